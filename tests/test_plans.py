"""Physical-plan properties that matter at scale: pruning, no needless shuffles, no Python on hot paths."""

from __future__ import annotations

from quarry.operators import graph, ingest, text
from quarry.plans import corpus, social, usage, weblog
from quarry.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> list[str]:
    """Exchanges other than the round-robin spread of a table small enough to be one file split."""
    return [line for line in plan.splitlines() if "Exchange" in line and "RoundRobinPartitioning" not in line]


def test_token_emit_has_no_shuffle_and_reads_one_column(spark, tables_dir):
    plan = plan_of(corpus.token_emit(spark, tables_dir))
    assert not shuffles(plan)
    assert "ReadSchema: struct<line:string>" in plan


def test_flow_totals_prune_columns_and_aggregate_before_the_shuffle(spark, tables_dir):
    plan = plan_of(usage.phone_flow_totals(spark, tables_dir))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_sum" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_parsers_stay_in_the_jvm(spark, tables_dir):
    for name, parse in [("traffic_lines", ingest.parse_traffic), ("access_lines", ingest.parse_access_log),
                        ("track_lines", ingest.parse_tracks), ("feed_lines", ingest.parse_feed)]:
        plan = plan_of(parse(read_table(spark, tables_dir, name)))
        assert "Python" not in plan and not shuffles(plan), name


def test_filters_reach_the_scan(spark, tables_dir):
    lines = read_table(spark, tables_dir, "access_lines").where("path >= '/weblog/2013-06-01'")
    plan = plan_of(weblog.visits.visit_span(ingest.hits(lines)))
    assert "PushedFilters: [IsNotNull(path), GreaterThanOrEqual(path,/weblog/2013-06-01)]" in plan


def test_word_counts_use_partial_aggregation(spark, tables_dir):
    plan = plan_of(text.term_counts(read_table(spark, tables_dir, "corpus_lines")))
    assert "partial_count" in plan


def test_common_friends_never_emits_mirrored_pairs(spark, tables_dir):
    rows = social.common_friends(spark, tables_dir).collect()
    assert all(r.a < r.b for r in rows)
    assert len({(r.a, r.b) for r in rows}) == len(rows)


def test_rankings_number_rows_per_partition_and_broadcast_only_offsets(spark, tables_dir):
    plan = plan_of(usage.flow_ranking(spark, tables_dir))
    # Rows are numbered inside each range partition of the checkpointed input; only the per-partition
    # offsets (one row per partition at most) are broadcast.
    assert "ExistingRDD" in plan and "Python" not in plan and "Pandas" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_results_do_not_depend_on_partition_count(spark, tables_dir):
    before = sorted(tuple(r) for r in usage.flow_ranking(spark, tables_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(tuple(r) for r in usage.flow_ranking(spark, tables_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_pairs_of_people_are_not_shuffled(spark, capsys):
    """Pairs outnumber edges by far, so they are grouped where they are made."""
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "x")], "person string, friend string")
    for pairs in (graph.common_friends(edges), graph.recommendations(edges)):
        pairs.explain()
        dealt = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
        assert dealt and not any("(a#" in line and " b#" in line or "candidate#" in line for line in dealt)
