"""DataFrame -> DataFrame operators: parsing, features, scaling, the forest and aggregates."""
