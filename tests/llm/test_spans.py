from itertools import combinations_with_replacement

from pyspark.sql import functions as F

from lakesmelt.llm.spans import extract_span_texts
from tests.support import assert_rows_equal, frame

SPANS_SCHEMA = "text string, spans array<struct<start: int, end: int>>"


def cut(spark, *rows):
    return frame(spark, SPANS_SCHEMA, *rows).select(
        extract_span_texts(F.col("text"), F.col("spans"))
    )


def test_spans_use_code_point_offsets_across_block_boundaries(spark):
    text = "a😀é\r\n\u2028漢\x00" * 96
    spans = list(
        combinations_with_replacement([0, 1, 255, 256, 257, 511, 512, 767, 768], 2)
    )
    assert_rows_equal(
        cut(spark, (text, spans)), [([text[start:end] for start, end in spans],)]
    )


def test_null_and_empty_texts(spark):
    assert_rows_equal(
        cut(spark, (None, None), ("", []), ("", [(0, 0)])), [(None,), ([],), ([""],)]
    )
