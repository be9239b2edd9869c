from __future__ import annotations

import math
import zlib
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from signalbox.llm.fingerprints import (
    MAX_DISTANCE,
    digest_distance,
    fingerprint,
    digest_similarity,
)
from signalbox.llm.words import mix64
from tests.llm.support import documents, random_prose, table
from tests.support import sorted_rows


def digest_byte_by_byte(text: str | None) -> str:
    data, counts = (text or "").encode(), [0] * 256
    for first, second in combinations(range(4), 2):
        multiplier = (
            int(
                mix64(
                    np.array(
                        [255 << 32 | 255 << 8 * first | 255 << 8 * second], np.uint64
                    )
                )[0]
            )
            | 1
        )
        for window in zip(*((bytes(4) + data)[shift:] for shift in range(5))):
            triplet = (
                window[4] << 32
                | window[first] << 8 * first
                | window[second] << 8 * second
            )
            counts[triplet * multiplier % 2**64 >> 56] += 1
    q1, q2, q3 = sorted(counts)[63:255:64]
    header = [zlib.crc32(data) & 255, int(math.log(len(data) + 1, 1.25))]
    header += [16 * quartile // (q3 or 1) for quartile in (q1, q2)]
    body = "".join(str((count > q1) + (count > q2) + (count > q3)) for count in counts)
    return f"{bytes(header).hex()}{int(body, 4):0128x}"


def test_digests_match_reference_implementation_including_edge_cases(spark):
    texts = [
        None,
        "",
        "a",
        "\0",
        "né 🚆",
        "same",
        "same",
        "a" * 9000,
        random_prose(Random(0), 30_000),
    ]
    digests = documents(spark, [(None, text) for text in texts]).select(
        "text", fingerprint(F.col("text"))
    )
    assert sorted_rows(digests) == sorted_rows(
        (text, digest_byte_by_byte(text)) for text in texts
    )


def test_similarity_decreases_as_more_text_is_replaced(spark, sample_texts):
    texts = [text for _, text in sample_texts if len(text) > 1000][:101]
    rows = [
        (
            replaced_chars,
            original[:1000],
            original[: 1000 - replaced_chars] + replacement[:replaced_chars],
        )
        for original, replacement in zip(texts, texts[1:])
        for replaced_chars in (0, 10, 100, 500, 1000)
    ]
    pairs = table(spark, rows, share=pa.int64(), one=pa.string(), other=pa.string())
    scored = pairs.withColumn(
        "near",
        digest_similarity(fingerprint(F.col("one")), fingerprint(F.col("other"))),
    )
    means = [mean for _, mean in sorted_rows(scored.groupBy("share").avg("near"))]
    assert means == sorted(set(means), reverse=True)
    assert means[0] == 1 and means[1] > 0.95 and means[-1] < 0.65


def test_distance_is_symmetric_bounded_and_null_for_invalid_digests(spark):
    zeros = "00" * 68
    expected = {
        zeros: 0,
        "01" + zeros[2:]: 1,
        "0003" + zeros[4:]: 25,
        zeros[2:] + "1b": 9,
        "ff" * 68: MAX_DISTANCE,
    }
    expected |= {None: None, "": None, "zz" * 68: None}
    df = table(spark, [(digest,) for digest in expected], other=pa.string())
    digest_col = F.col("other")
    distances = df.select(
        digest_col,
        digest_distance(F.lit(zeros), digest_col),
        digest_distance(digest_col, F.lit(zeros)),
    )
    assert sorted_rows(distances) == sorted_rows(
        (digest, distance, distance) for digest, distance in expected.items()
    )


def test_empty_table(no_documents):
    assert sorted_rows(no_documents.select(fingerprint(F.col("text")))) == []
