"""Line grammars used by the parsers.

All patterns are Java regular expressions evaluated by Spark (``rlike`` /
``regexp_extract``), so the whole parser stays inside whole-stage codegen.
"""

# An access line, matched from its first character: address (four runs of
# ASCII digits joined by dots, no range check), identity and user both '-',
# the bracketed time text, the quoted request, the status digits and a '-'
# in place of the byte count.  Anything may follow.  The time text and the
# request are the shortest captures that let the whole pattern match and
# never span a newline.  Groups: 1 address, 2 time text, 3 request, 4 status.
ACCESS_LINE_PATTERN = (
    r'^([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+) - - \[([^\n]*?)\] "([^\n]*?)" ([0-9]+) -'
)

# The same grammar, but the field after the status may also be a byte count
# as Common Log Format writes it.  Group 5 is '-' or the count.
ACCESS_LINE_WITH_SIZE_PATTERN = (
    r'^([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+) - - \[([^\n]*?)\] "([^\n]*?)" ([0-9]+) (-|[0-9]+)'
)

# Time text of an access line: day (one or two digits) / English month
# abbreviation (any case) / four-digit year : HH : mm : ss, then an optional
# blank and an optional UTC offset written +hhmm, +hh:mm or Z.  ``\z`` is the
# absolute end of input (Java's ``$`` would also match before a final '\r').
# Groups: 1 day, 2 month, 3 year, 4 hour, 5 minute, 6 second, 7 offset.
TIME_TEXT_PATTERN = (
    r'^([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ?'
    r'(Z|[+-][0-9]{2}:?[0-9]{2})?\z'
)

# Offset text: sign, hours, optional colon, minutes.
OFFSET_PATTERN = r'^([+-])([0-9]{2}):?([0-9]{2})$'

# English month abbreviations, January first, compared in lower case.
MONTH_ABBREVIATIONS = (
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
)

# A syslog header in front of a live record: '<', one to three ASCII digits,
# '>'.  Group 1 is the priority digits, group 2 the rest of the record.
SYSLOG_PRI_PATTERN = r'^<([0-9]{1,3})>([\s\S]*)$'
