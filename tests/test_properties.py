"""Property checks of column functions against plain-Python versions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyloom.functions.flags import bad_flag, parse_flag
from tallyloom.functions.numeric import scaled_round

SPELLINGS = ["true", "t", "1", "false", "f", "0", "yes", "NA", "", "?", "Y"]


def python_flag(text):
    if text is None:
        return None, 0
    folded = text.strip(" ").lower()
    if folded in ("true", "t", "1"):
        return True, 0
    if folded in ("false", "f", "0"):
        return False, 0
    return None, 1


flag_text = st.one_of(
    st.none(),
    st.builds(
        lambda word, upper, left, right: " " * left + (word.upper() if upper else word) + " " * right,
        st.sampled_from(SPELLINGS),
        st.booleans(),
        st.integers(0, 2),
        st.integers(0, 2),
    ),
    st.text(max_size=4),
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(flag_text, min_size=1, max_size=30))
def test_flags_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r[0], r[1]) for r in df.select(parse_flag("v"), bad_flag("v")).collect()]
    assert got == [python_flag(v) for v in values]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=st.lists(st.integers(1, 10**6).flatmap(lambda n: st.tuples(st.integers(1, n), st.just(n))), min_size=1, max_size=40))
def test_scaled_round_is_integer_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "k long, n long")
    got = [r[0] for r in df.select(scaled_round("k", "n")).collect()]
    assert got == [((2000 * k + n) // (2 * n)) / 100 for k, n in pairs]
