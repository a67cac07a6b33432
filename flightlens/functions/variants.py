"""Column helpers over JSON text and Spark's VARIANT type.

Everything here builds JVM-side expressions, so the work stays inside
whole-stage code generation and no Python runs per row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_strict(text) -> Column:
    """Parse JSON text to a variant, or NULL unless the text is exactly one JSON value.

    ``try_parse_json`` stops after the first value and ignores what follows,
    so ``{"a":1} x`` would pass.  The text is therefore parsed as the first
    of two elements of an array, the second being the text's own hash: it is
    found there only if the text is one whole value, since no text that
    closes the array early goes on with its own hash.
    """
    t = _col(text)
    mark = F.xxhash64(t)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = lambda v: (F.try_variant_get(v, "$[1]", "bigint") == mark) & F.try_variant_get(v, "$[2]", "variant").isNull()
    # Bound to a variable, the parsed pair is computed once.
    return F.transform(F.array(pair), lambda v: F.when(whole(v), F.try_variant_get(v, "$[0]", "variant")))[0]


def is_strict_json(text) -> Column:
    """True when the text is exactly one JSON value with only white space around it."""
    return F.coalesce(parse_strict(text).isNotNull(), F.lit(False))


def vtype(v) -> Column:
    """Type name of a variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID, ..."""
    return F.schema_of_variant(_col(v))


def field(v, name: str) -> Column:
    """The variant value of an object field; SQL NULL when absent or not an object."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(_col(v), f"$['{escaped}']", "variant")


def fields(v, names: list[str]) -> Column:
    """A struct of the variant values of some fields, each NULL when absent; NULL when not an object."""
    return F.try_variant_get(_col(v), "$", "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">")


def is_object(v) -> Column:
    """True for a JSON object, found without walking through what it holds."""
    return F.try_variant_get(_col(v), "$", "struct<any:variant>").isNotNull()


def elements(v) -> Column:
    """The elements of a JSON array; NULL for anything else."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def is_string(v) -> Column:
    return vtype(v) == "STRING"


def is_json_null(v) -> Column:
    """True when the value is present and JSON null (not SQL NULL)."""
    return F.coalesce(F.is_variant_null(_col(v)), F.lit(False))


def string_or_null(v) -> Column:
    """The string when the value is a JSON string, else NULL."""
    v = _col(v)
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def text_or_json(v) -> Column:
    """The string when a JSON string, compact JSON text for other values, NULL when absent or JSON null."""
    v = _col(v)
    return (F.when(v.isNull() | is_json_null(v), F.lit(None).cast("string"))
            .when(is_string(v), F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def json_text(v) -> Column:
    """Compact JSON text of a value; NULL only when absent (JSON null gives 'null')."""
    return F.to_json(_col(v))


def value_text(v) -> Column:
    """Compact JSON text of a value; NULL when absent or JSON null."""
    v = _col(v)
    return F.when(~is_json_null(v), F.to_json(v))


def truthy(v) -> Column:
    """Python-style truth of a JSON value: present and not null, false, 0, '', {} or []."""
    v = _col(v)
    t = vtype(v)
    return F.coalesce(
        F.when(v.isNull(), F.lit(False))
        .when(t == "VOID", F.lit(False))
        .when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(v, "$", "double") != 0)
        .when(t == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .otherwise(~F.to_json(v).isin("{}", "[]")),
        F.lit(False),
    )


_WIDEST = 1e37
_INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def lenient_int_wide(v) -> Column:
    """Lenient integer conversion to decimal(38,0), wide enough to see 32-bit overflow.

    A JSON number truncates toward zero; true gives 1 and false 0; a string of
    optional white space, optional sign, digits and optional white space gives
    that number; anything else gives NULL.  An integral number converts
    exactly; a number with a fraction is read as a double first, as JSON
    readers do, so 1.99999999999 truncates to 1 rather than rounding up.
    Numbers of more than 37 digits become the limit of that size, so that
    they still show as overflow.
    """
    v = _col(v)
    t = vtype(v)
    s = F.try_variant_get(v, "$", "string")
    integral = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | t.rlike(r"^DECIMAL\([0-9]+,0\)$")
    fractional = t.isin("DOUBLE", "FLOAT") | (t.startswith("DECIMAL") & ~integral)
    d = F.try_variant_get(v, "$", "double")
    small = F.abs(d) < F.lit(9.0e18)
    truncated = (F.when(small, F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).cast("decimal(38,0)"))
                 .otherwise(F.greatest(F.lit(-_WIDEST), F.least(F.lit(_WIDEST), d)).cast("decimal(38,0)")))
    digits = F.regexp_replace(s, r"\s", "")
    return (
        F.when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1)).otherwise(F.lit(0))
               .cast("decimal(38,0)"))
        .when(integral, F.try_variant_get(v, "$", "decimal(38,0)"))
        .when(fractional, truncated)
        .when((t == "STRING") & s.rlike(_INT_TEXT),
              F.coalesce(digits.try_cast("decimal(38,0)"),
                         F.when(digits.startswith("-"), F.lit(-_WIDEST)).otherwise(F.lit(_WIDEST)).cast("decimal(38,0)")))
    )


def to_bigint(wide: Column) -> Column:
    """Narrow a decimal(38,0) to bigint, NULL beyond 64 bits."""
    return wide.try_cast("bigint")


def outside_int32(wide: Column) -> Column:
    """True when a converted value does not fit a 32-bit integer."""
    return F.coalesce((wide < -(2 ** 31)) | (wide > 2 ** 31 - 1), F.lit(False))
