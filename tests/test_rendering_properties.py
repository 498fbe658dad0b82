"""List rendering against a direct Python statement of the rule, on generated lists.

Elements are drawn from text with quotes, apostrophes, commas and spaces;
lists may be empty or NULL.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from terralens.functions import dialling_text, list_to_text


def rule(values, extra=""):
    """Quote each element as Python shows text, join by ', ', trim ', then extra."""
    if values is None:
        return None
    quoted = [repr(v) for v in values]
    text = ", ".join(quoted).strip("'")
    return text.strip(extra) if extra else text


ELEMENT = st.text(alphabet=st.sampled_from(list("ab '\",.-\\")), max_size=6)
LISTS = st.lists(st.one_of(st.none(), st.lists(ELEMENT, max_size=4)), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LISTS)
def test_list_text_follows_the_rule(spark, lists):
    df = spark.createDataFrame([(x,) for x in lists], "l array<string>")
    got = [tuple(r) for r in df.select(list_to_text("l"), list_to_text("l", '"')).collect()]
    assert got == [(rule(x), rule(x, '"')) for x in lists]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["", "+1", "+44"])),
                          st.one_of(st.none(), st.lists(st.sampled_from(["1", "201", "7'"]), max_size=3))),
                min_size=1, max_size=20))
def test_dialling_text_is_root_then_rendered_suffixes(spark, rows):
    df = spark.createDataFrame(rows, "root string, suffixes array<string>")
    got = [r[0] for r in df.select(dialling_text("root", "suffixes")).collect()]
    assert got == [None if root is None or suf is None else root + rule(suf) for root, suf in rows]
