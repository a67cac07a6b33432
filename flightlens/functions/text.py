"""Text expressions: Unicode-aware stripping, code cleaning and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode spaces, tabs, line
# breaks and the ASCII separators 0x1c-0x1f.
_WS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def strip(c) -> Column:
    """Remove leading and trailing white space, tabs and Unicode spaces included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def clean_code(c) -> Column:
    """Strip and upper-case a typed-in code; NULL stays NULL."""
    return F.upper(strip(c))


def is_two_alnum(c) -> Column:
    """Exactly two characters, each a Unicode letter or digit."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(r"^[\p{L}\p{N}]{2}$")


def label(name, code) -> Column:
    """'name (CODE)', NULL when the name is NULL (concat, unlike concat_ws, keeps NULL)."""
    name = F.col(name) if isinstance(name, str) else name
    code = F.col(code) if isinstance(code, str) else code
    return F.concat(name, F.lit(" ("), code, F.lit(")"))


def nonempty(c) -> Column:
    """The value, or NULL when it is NULL or the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != "", c)
