from lakesmelt.llm import queries
from lakesmelt.llm.line_dedup import dedup_lines, drop_common_lines
from lakesmelt.scratch import MAX_BROADCAST_SETTING
from lakesmelt.session import session_settings
from tests.llm.support import EDGE_CASE_TEXTS, documents, collect_ordered_by_id
from tests.support import assert_matches_sql, assert_rows_equal, frame, sample_dir

FOOTER = "All rights are reserved."


def test_query_matches_reference_sql(spark):
    folder = sample_dir("sf0.01")
    assert_matches_sql(
        queries.common_lines(spark, folder), folder, queries.COMMON_LINES_SQL
    )


def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS * 3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    folder = str(tmp_path)
    assert_matches_sql(
        queries.common_lines(spark, folder), folder, queries.COMMON_LINES_SQL
    )


def test_keeps_common_line_only_in_last_document(spark):
    texts = [f"a\n{FOOTER}\nb", f" \t{FOOTER.upper()}\r", f"{FOOTER}\n{FOOTER}\n"]
    assert_rows_equal(
        dedup_lines(documents(spark, texts)).select(
            "dropped_lines", "n_lines", "kept_text"
        ),
        [([1], 3, "a\nb"), ([0], 1, ""), ([], 3, texts[2])],
    )


def test_preserves_short_lines_rare_lines_and_non_ascii_case_variants(spark):
    short, accented = "é" * 19, "é" * 20
    texts = [
        f"{short}\n{accented}\n{accented}",
        f"{short}\n{accented}",
        f"{short}\n{'É' * 20}",
    ]
    assert (
        collect_ordered_by_id(dedup_lines(documents(spark, texts)), "kept_text")
        == texts
    )


def test_duplicate_ids_count_once_and_null_id_sorts_first(spark):
    rows = [(1, FOOTER), (1, FOOTER), (1, f"own\n{FOOTER}"), (2, FOOTER), (3, None)]
    assert_rows_equal(
        drop_common_lines(frame(spark, "doc_id long, text string", *rows)), rows
    )
    assert_rows_equal(
        drop_common_lines(
            frame(spark, "doc_id long, text string", *rows, (None, FOOTER))
        ),
        [(1, ""), (1, ""), (1, "own"), (2, FOOTER), (3, None), (None, "")],
    )


def test_salted_shuffle_join_preserves_results(spark, large_cluster):
    docs = documents(spark, [f"{FOOTER}\n{i}" for i in range(300)])
    with session_settings(spark, {MAX_BROADCAST_SETTING: "0"}):
        deduped_texts = collect_ordered_by_id(dedup_lines(docs), "kept_text")
    assert deduped_texts == [*map(str, range(299)), f"{FOOTER}\n299"]
