import random
from collections import Counter

from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.support import count_rows, run_duckdb_query
from tests.support import assert_same_rows, collect_dicts
from truecurve.llm.corpus import read_table
from truecurve.llm.queries import URL_VERDICTS_SQL, url_verdicts
from truecurve.llm.url_filter import apply_url_rules, create_rule_table


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def test_random_nested_rules_match_brute_force(shuffling_spark):
    rng = random.Random(1)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, max_labels))
        )

    def random_path():
        return "/" + "".join(rng.choices("x/", k=rng.randint(0, 4)))

    rules = [
        (random_host(3), random_path(), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    url_parts = [(random_host(4), random_path()) for _ in range(1500)]

    def match_rules(host, path):
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return host, path, *max(matches, default=(0, 0, "block", None))[2:]

    pages_df = pages(shuffling_spark, [f"http://{h}{p}?q" for h, p in url_parts])
    result_df = apply_url_rules(
        pages_df, create_rule_table(shuffling_spark, rules), default="block"
    )
    assert count_rows(result_df, "host", "path", "verdict", "rule") == Counter(
        match_rules(*parts) for parts in url_parts
    )


def test_handles_edge_case_urls_and_rules(spark):
    rules = [("NET", None, "block"), ("x.net", "/a", "allow")]
    rules += [(None, "/", "block"), ("org", "", "?")]
    padding = "h" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "x.net/a": ("", "", None, "allow"),
        "HTTP://WWW.X.NET/a/B#f?g": ("www.x.net", "/a/B", "x.net/a", "allow"),
        "http://x.net/A": ("x.net", "/A", "net", "block"),
        "http://xx.net?/a": ("xx.net", "", "net", "block"),
        "http://É.planet/\n://net/": ("É.planet", "/\n://net/", None, "allow"),
        "://org": ("org", "", None, "allow"),
        f"http://{padding}.x.net/a{padding}": (
            f"{padding}.x.net",
            f"/a{padding}",
            "x.net/a",
            "allow",
        ),
    }
    pages_df = pages(spark, [*expected] * 2).withColumns(
        {
            "page_id": lit(None).cast("long"),
            "Host": lit(1),
            "key": lit(2),
            "page": lit(3),
        }
    )
    result_df = apply_url_rules(pages_df, create_rule_table(spark, rules))
    assert result_df.columns == [
        "page_id",
        "url",
        "key",
        "page",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert count_rows(result_df, "url", *result_df.columns[-4:]) == {
        (u, *v): 2 for u, v in expected.items()
    }


def test_skewed_host_is_spread_across_partitions(shuffling_spark):
    pages_df = pages(shuffling_spark, [f"http://hot.net/{i}" for i in range(6000)])
    result_df = apply_url_rules(
        pages_df, create_rule_table(shuffling_spark, [("hot.net", "/", "block")])
    )
    partition_counts = count_rows(result_df, spark_partition_id(), "verdict")
    assert {verdict for _, verdict in partition_counts} == {"block"}
    assert partition_counts.total() == 6000 and max(partition_counts.values()) < 2500


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(
        pages(spark, []), create_rule_table(spark, [("net", "/", "block")])
    ).isEmpty()
    unmatched_df = apply_url_rules(
        pages(spark, ["http://a.net/"]), create_rule_table(spark, [])
    )
    assert count_rows(unmatched_df, "rule", "verdict") == {(None, "allow"): 1}


def test_url_verdicts_match_sql(spark, sample_dir):
    expected = run_duckdb_query(
        URL_VERDICTS_SQL, pages=read_table(spark, sample_dir, "pages")
    )
    assert_same_rows(collect_dicts(url_verdicts(spark, sample_dir)), expected)
