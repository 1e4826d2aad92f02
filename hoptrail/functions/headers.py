"""Column expressions for reading message headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8, try_element_at


def last_header(name: str, headers_col: str = "headers") -> Column:
    """Return the string value of the last header named ``name``, or null if it is missing or has no value.

    Invalid UTF-8 bytes are replaced with U+FFFD, so a corrupt id never fails a job.
    """
    matching_headers = F.filter(headers_col, lambda header: header["key"] == name)
    return make_valid_utf8(
        try_element_at(matching_headers, lit(-1))["value"].cast("string")
    )
