"""Small synthetic text corpora for tests."""

import os
import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row text_hash score held_out trains fingerprint copies words at content key_a spans gaps rest "
    "redacted toxic slot owner repository kind start ids shard tie host paths number first"
).split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (9004, "One"),
    (9005, "ÄÖ Straße İ 日本語 \U0001fae0 a\x00b c▁d"),
    (9006, "the same row comes twice"),
    (9006, "the same row comes twice"),
    (9007, "one id with a first text"),
    (9007, "one id with another text"),
    (None, "a row without any id"),
    (None, None),
    (-5, "x" * 3000),
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def sample_folder(scale="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


class TextGenerator:
    """Generates random text with a Zipf-like word frequency distribution."""

    def __init__(self, seed, vocabulary=3000):
        self.random = random.Random(seed)
        lengths = self.random.choices(range(2, 12), k=vocabulary)
        self._words = [
            "".join(self.random.choices(ascii_lowercase + "éñ", k=n)) for n in lengths
        ]
        self._weights = [1 / (rank + 3) for rank in range(vocabulary)]

    def words(self, count):
        return self.random.choices(self._words, self._weights, k=count)

    def text(self, count):
        words = self.words(count)
        return " ".join(
            f"{' '.join(words[n : n + 9]).capitalize()}." for n in range(0, count, 9)
        )


def table(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra null columns to test for name collisions."""
    rows = spark.createDataFrame(rows, schema).repartition(3)
    return rows.withColumns(
        {name: lit(None).cast("int") for name in CONFLICTING_COLUMNS}
    )


def collect_multiset(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))
