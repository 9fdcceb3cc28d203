"""Tests for the wildcard automaton against a per-rule regex reference. All URLs are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chandlery.llm import queries, queries_sql, urls
from chandlery.llm.urls import ALLOW, BLOCK, Automaton, Rule, apply_rules
from tests.compare import assert_tables_equal, run_sql
from tests.rows import create_df

RULES = st.builds(
    Rule,
    st.sampled_from([ALLOW, BLOCK]),
    st.text("ab.é*?", max_size=5),
    st.text("ab/😀*?", max_size=4),
    st.integers(0, 1),
)
URLS = st.tuples(st.text("ab.é", max_size=7), st.text("ab/😀", max_size=7))


def _matches_rule(rule, host, path):
    def glob_to_regex(glob):
        return "".join(
            {"*": ".*", "?": "."}.get(char, re.escape(char)) for char in glob
        )

    return re.fullmatch(rf"(.*\.)?{glob_to_regex(rule.host)}", host) and re.match(
        glob_to_regex(rule.path), path
    )


@settings(deadline=None, max_examples=150)
@given(st.lists(RULES, max_size=30), st.lists(URLS, max_size=20))
def test_automaton_matches_regex_reference(rules, url_parts):
    automaton = Automaton(rules)
    actual = automaton.winners(
        pa.array([f".{host}#{path}" for host, path in url_parts], pa.string())
    )
    assert actual.tolist() == [
        next(
            (i for i, rule in enumerate(automaton.rules) if _matches_rule(rule, *url)),
            len(rules),
        )
        for url in url_parts
    ]


def test_handles_thousands_of_rules_and_patterns_longer_than_a_machine_word():
    rules = [Rule(BLOCK, f"site{i}.test", "/" + "x" * (i % 150)) for i in range(2000)]
    automaton = Automaton(rules)
    rule_indices = automaton.winners(
        pa.array([f".www.{r.host}#{r.path}yz" for r in rules[::9]])
    )
    assert [automaton.rules[i] for i in rule_indices] == rules[::9]


def test_handles_edge_case_urls(spark):
    long_path = "/en/" + "x" * 30_000
    expected = {
        None: ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        "example.com/en/": ("", "", None, BLOCK),
        "://": ("", "", None, BLOCK),
        "http://example.com": ("example.com", "", None, BLOCK),
        "http://example.com?/en/": ("example.com", "", None, BLOCK),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://A.Example.COM/en/#x": (
            "a.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "ftp://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "x://É.org/a.com/\n?u=y://a.com/": ("É.org", "/a.com/\n", None, BLOCK),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, BLOCK),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
    }
    rows = [{"url": url, "host": "theirs", "rule": "theirs"} for url in expected] * 2
    pages_df = create_df(spark, rows, "url string, host string, rule string")
    actual = apply_rules(pages_df, queries.SITE_RULES, default=BLOCK).collect()
    assert len(actual) == len(rows)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected


def test_handles_empty_input_and_empty_rule_list(spark):
    assert apply_rules(create_df(spark, [], "url string"), queries.SITE_RULES).isEmpty()
    page_df = create_df(spark, [{"url": "http://a.test/"}], "url string")
    assert apply_rules(page_df, []).first()[-2:] == (None, ALLOW)


def test_rejects_invalid_rules_and_too_many_states(monkeypatch):
    with pytest.raises(ValueError, match="allow or block"):
        Rule("maybe", "a.test")
    monkeypatch.setattr(urls, "MAX_STATES", 10)
    with pytest.raises(ValueError, match="more than 10 states"):
        Automaton(queries.SITE_RULES)


def test_query_matches_reference_sql_and_prunes_html_column(spark, sample_dir, capsys):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    verdicts_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "html" not in plan
        and "Exchange" not in plan
        and plan.count("winning_rule(") == 1
    )
    assert_tables_equal(verdicts_df, run_sql(sample_dir, queries_sql.URL_VERDICTS))
