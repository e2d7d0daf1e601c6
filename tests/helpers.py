import datetime as dt

UTC = dt.timezone.utc


def norm(value):
    """Comparable form of a collected value: floats rounded, instants in UTC."""
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=_key)


EPOCH = dt.datetime(1970, 1, 1)


def utc_wall_clock(micros):
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def spark_rows(df) -> list[tuple]:
    """Collected rows with TIMESTAMP (instant) columns as naive UTC values,
    whatever the session and process time zones."""
    from pyspark.sql import functions as F
    instants = [i for i, (_, t) in enumerate(df.dtypes) if t == "timestamp"]
    cols = [F.unix_micros(F.col(n)).alias(n) if t == "timestamp" else F.col(n) for n, t in df.dtypes]
    rows = []
    for r in df.select(*cols).collect():
        values = list(r)
        for i in instants:
            values[i] = utc_wall_clock(values[i])
        rows.append(values)
    return rows_of(rows)
