"""Property checks of the JSON helpers on generated inputs."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightlens.functions import variants as V
from tests import brute

_json = st.recursive(
    st.none() | st.booleans() | st.integers(-10 ** 12, 10 ** 12) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=6)

_noise = st.sampled_from(["", " ", "\t", "x", "}", "]", ",0]", "{", "1", '"', "],[2", "\n"])


@st.composite
def bodies(draw):
    text = json.dumps(draw(_json), separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])))
    cut = draw(st.integers(0, len(text)))
    kind = draw(st.sampled_from(["whole", "prefix", "suffix", "padded"]))
    if kind == "prefix":
        return text[:cut]
    if kind == "suffix":
        return text + draw(_noise) + draw(_noise)
    if kind == "padded":
        return draw(st.sampled_from([" ", "\n", "\t", ""])) + text + draw(st.sampled_from([" ", "\r\n", ""]))
    return text


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bodies(), min_size=150, max_size=150))
def test_strict_validity_matches_python_json(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, b string")
    got = {r.i: r.ok for r in df.select("i", V.is_strict_json("b").alias("ok")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute.strict(t)[0], t


_ints = st.one_of(
    st.integers(-10 ** 20, 10 ** 20).map(str),
    st.floats(-1e6, 1e6, allow_nan=False).map(lambda f: json.dumps(f)),
    st.booleans().map(json.dumps),
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{1,12}[ \t]{0,2}\Z").map(json.dumps),
    st.text(alphabet="0123456789.+-_ ae", max_size=6).map(json.dumps),
    st.just("null"))


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_ints, min_size=200, max_size=200))
def test_lenient_integers_match_rule(spark, values):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    wide = V.lenient_int_wide(F.parse_json("v"))
    got = {r.i: (r.x, r.big) for r in df.select("i", V.to_bigint(wide).alias("x"),
                                                  V.outside_int32(wide).alias("big")).collect()}
    for i, v in enumerate(values):
        want = brute.lenient_int(json.loads(v))
        x, big = got[i]
        if want is None:
            assert x is None and not big, v
        else:
            assert big == (not -2 ** 31 <= want <= 2 ** 31 - 1), v
            if -2 ** 63 <= want < 2 ** 63:
                assert x == want, v
