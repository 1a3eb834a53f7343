"""UTF-16 decoding that returns null for malformed input, where Spark's ``decode`` would fail the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matched against one character per byte: a BOM, followed by single code units or high-low surrogate pairs.
_UTF16_BE_PATTERN = r"\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+"
_UTF16_LE_PATTERN = r"\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"


def try_decode_utf16(payload: Column) -> Column:
    """Decode the text after the byte-order mark (BOM). Return null if the BOM is missing or the text is malformed."""
    is_well_formed = F.decode(payload, "ISO-8859-1").rlike(
        rf"(?s)\A(?:{_UTF16_BE_PATTERN}|{_UTF16_LE_PATTERN})\z"
    )
    return F.decode(F.when(is_well_formed, payload), "UTF-16")
