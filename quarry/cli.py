"""Command line: run a job over a folder of tables and write its output.

    python -m quarry land --folder /data/raw --out /data/tables
    python -m quarry report inverted_index --tables /data/tables --out /data/out/index
    python -m quarry report inverted_index --tables text:/data/articles --out /data/out/index
    python -m quarry ingest traffic_lines --tables /data/tables --out /data/out/traffic
    python -m quarry pack --tables /data/tables --out /data/out/archive --compression BLOCK
    python -m quarry compact --tables /data/tables --out /data/out/corpus --target-bytes 134217728
    python -m quarry routed --tables /data/tables --out /data/out/totals

``report`` writes tab-separated text lines (nested values as JSON). Jobs whose output must not silently
replace an earlier run refuse to write into an existing folder.
"""

from __future__ import annotations

import argparse

from quarry.plans import corpus, files, ingest, lists, social, tracks, usage, weblog
from quarry.session import build_session
from quarry.sources import archive, landing, sinks, smallfiles
from quarry.sources.tables import read_table

#: Text reports: job, and whether an existing output folder makes the run fail instead of being replaced.
REPORTS = {
    "word_count": (corpus.word_count, False),
    "word_count_with_side_data": (corpus.word_count_with_side_data, False),
    "token_emit": (corpus.token_emit, False),
    "keyword_count": (corpus.keyword_count, False),
    "term_counts": (corpus.term_counts, True),
    "inverted_index": (corpus.inverted_index, False),
    "document_frequency": (corpus.document_frequency, False),
    "top_words": (corpus.top_words, False),
    "top_words_per_file": (corpus.top_words_per_file, False),
    "search_corpus": (corpus.search_corpus, False),
    "phone_profiles": (usage.phone_profiles, False),
    "trending_words": (social.trending_words, False),
    "traffic_hourly_profile": (usage.traffic_hourly_profile, False),
    "visit_sessions": (weblog.visit_sessions, False),
    "phone_flow_totals": (usage.phone_flow_totals, True),
    "flow_ranking": (usage.flow_ranking, False),
    "traffic_daily_totals": (usage.traffic_daily_totals, False),
    "visit_span": (weblog.visit_span, False),
    "visit_checkpoints": (weblog.visit_checkpoints, False),
    "dwell_report": (weblog.dwell_report, False),
    "calendar_counts": (weblog.calendar_counts, False),
    "period_report": (weblog.period_report, False),
    "daily_page_views": (weblog.daily_page_views, False),
    "page_report": (weblog.page_report, False),
    "request_bursts": (weblog.request_bursts, False),
    "visitor_retention": (weblog.visitor_retention, False),
    "friend_followers": (social.friend_followers, False),
    "common_friends": (social.common_friends, False),
    "ancestors_all_generations": (social.ancestors_all_generations, False),
    "posts_per_user": (social.posts_per_user, False),
    "user_leaderboard": (social.user_leaderboard, False),
    "monthly_user_leaderboard": (social.monthly_user_leaderboard, False),
    "ip_file_pairs": (lists.ip_file_pairs, True),
    "ips_in_several_files": (lists.ips_in_several_files, True),
    "average_score": (lists.average_score, False),
    "number_rank": (lists.number_rank, False),
    "track_run_merge": (tracks.track_run_merge, False),
    "access_point_visits": (tracks.access_point_visits, False),
    "access_point_flows": (tracks.access_point_flows, False),
    "ingest_quality_report": (ingest.ingest_quality_report, False),
}

#: Reports written as text with a header line naming the columns.
HEADED = {
    "grandchild_grandparent": social.grandchild_grandparent,
    "factory_addresses": social.factory_addresses,
}

#: Reports that can also write the lines they set aside.
WITH_QUARANTINE = {"average_score": lists.run_average_score, "number_rank": lists.run_number_rank}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quarry", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="write a job's rows as tab-separated text")
    rep.add_argument("job", choices=sorted([*REPORTS, *HEADED]))
    rep.add_argument("--quarantine", help=f"folder for lines set aside, by {' and '.join(WITH_QUARANTINE)}")
    ing = sub.add_parser("ingest", help="type a raw table; set-aside rows go to a quarantine folder")
    ing.add_argument("table", choices=sorted(ingest.INGEST_RULES))
    pack = sub.add_parser("pack", help="pack the corpus files into a name-to-content archive")
    pack.add_argument("--compression", default="BLOCK", choices=archive.COMPRESSION_MODES)
    comp = sub.add_parser("compact", help="rewrite the corpus line table as few large files")
    comp.add_argument("--target-bytes", type=int, default=smallfiles.TARGET_BYTES)
    sub.add_parser("routed", help="per-phone totals, 11-character phones and others in separate outputs")
    land = sub.add_parser("land", help="load a tree of text files into the line tables that the other commands read")
    land.add_argument("--folder", required=True, help="folder whose sub-folders hold the text files of one table each")
    land.add_argument("--out", required=True, help="folder for the tables, which must not hold them yet")
    land.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    for p in (rep, ing, pack, comp, sub.choices["routed"]):
        p.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs, or text:<folder of text files>")
        p.add_argument("--out", required=True, help="output folder")
        p.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.command == "report" and args.quarantine and args.job not in WITH_QUARANTINE:
        parser.error(f"{args.job} sets no lines aside")

    spark = build_session(args.master)
    if args.command == "report" and args.job in HEADED:
        sinks.write_with_header(HEADED[args.job](spark, args.tables), args.out)
    elif args.command == "report" and args.quarantine:
        WITH_QUARANTINE[args.job](spark, args.tables, args.out, args.quarantine)
    elif args.command == "report":
        job, fail_if_exists = REPORTS[args.job]
        mode = sinks.FAIL_IF_EXISTS if fail_if_exists else sinks.REPLACE
        sinks.write_delimited(job(spark, args.tables), args.out, mode=mode)
    elif args.command == "land":
        landing.land_text_folders(spark, args.folder, args.out)
    elif args.command == "ingest":
        ingest.run_ingest(spark, args.tables, args.table, args.out)
    elif args.command == "pack":
        files.pack_corpus(spark, args.tables, args.out, args.compression)
    elif args.command == "compact":
        smallfiles.compact(read_table(spark, args.tables, "corpus_lines"), args.out, args.target_bytes)
    elif args.command == "routed":
        usage.run_traffic_totals_routed(spark, args.tables, args.out)
    spark.stop()
