"""Column functions for raw text and bytes.

All are JVM-side expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest accepted record, in bytes (2 MiB).
MAX_RECORD_BYTES = 2 * 1024 * 1024



def _bytes(b: bytes) -> Column:
    return F.lit(bytearray(b))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def terminator_length(value) -> Column:
    """Bytes of the final ``\\r\\n`` (2) or ``\\n`` (1) of a binary line, else 0."""
    v = _col(value)
    return (
        F.when(F.substring(v, -2, 2) == _bytes(b"\r\n"), F.lit(2))
        .when(F.substring(v, -1, 1) == _bytes(b"\n"), F.lit(1))
        .otherwise(F.lit(0))
    )


def strip_terminator(value) -> Column:
    """The binary line without one final ``\\r\\n`` or ``\\n``."""
    v = _col(value)
    return F.substring(v, F.lit(1), F.octet_length(v) - terminator_length(v))


def line_bytes(value) -> Column:
    """Length in bytes of the line without its terminator."""
    v = _col(value)
    return F.octet_length(v) - terminator_length(v)


def utf8_text(value) -> Column:
    """Bytes as UTF-8 text; every invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def line_message(value) -> Column:
    """A landed line as message text: terminator removed, decoded as UTF-8."""
    return utf8_text(strip_terminator(value))


def is_blank(text) -> Column:
    """True when the text is null or holds only Unicode white space.

    Spark's ``trim`` removes spaces only, so tabs, line breaks and other
    Unicode spaces are checked with a Unicode-aware character class.
    """
    t = _col(text)
    return F.coalesce(~t.rlike(r"(?U)\S"), F.lit(True))


def trim_unicode(text) -> Column:
    """Remove leading and trailing Unicode white space (``\\r`` included)."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def decode_gbk(value, charset: str = "GBK") -> Column:
    """Legacy GBK bytes to text.

    When the bytes are not valid in the charset, the text is the UTF-8 reading
    of the same bytes with U+FFFD for each invalid sequence, so nothing is lost
    to a wrong guess. Needs ``prepare_session`` (Java charsets, replacement on
    bad bytes). Charset names ignore case.
    """
    v = _col(value)
    decoded = F.decode(v, charset.upper())
    return F.when(F.instr(decoded, "�") > 0, utf8_text(v)).otherwise(decoded)


def unescape_unicode(text) -> Column:
    """Expand ``\\uXXXX`` escapes, then ``&lt;`` and ``&gt;``.

    Each escape is a UTF-16 code unit. The two of a surrogate pair are decoded
    together, every other one alone, so a lone surrogate becomes U+FFFD and
    takes nothing with it. Text that is not an escape is left as written.
    """
    t = _col(text)
    # Zero-width split around every escape, but not inside a surrogate pair.
    esc = r"\\u[0-9A-Fa-f]{4}"
    high, low = r"\\u[Dd][89ABab][0-9A-Fa-f]{2}", r"\\u[Dd][C-Fc-f][0-9A-Fa-f]{2}"
    borders = f"(?<={esc})(?<!{high})|(?<={esc})(?!{low})|(?<!{esc})(?={esc})"
    pieces = F.split(t, borders)
    decoded = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike(f"^(?:{esc})+$"),
            F.decode(F.unhex(F.regexp_replace(p, r"\\u", "")), "UTF-16BE"),
        ).otherwise(p),
    )
    joined = F.array_join(decoded, "")
    return F.when(t.isNull(), F.lit(None).cast("string")).otherwise(
        F.replace(F.replace(joined, F.lit("&lt;"), F.lit("<")), F.lit("&gt;"), F.lit(">"))
    )
