import re
from collections import Counter

from lotwise.llm import quality


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts, hit = Counter(windows), set()
    for i, w in enumerate(windows):
        if counts[w] > 1:
            hit.update(range(i, i + 8))
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(hit),
            len(words) < 20 or 100 * len(hit) > 30 * len(words))


def test_counts_equal_a_plain_reading(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, " \n\t\x0b\x85 x"), (-4, "a b c d e f g h " * 2),
                                   (-5, "é b\n\né b\nc|<" * 9)], "doc_id long, text string")
    texts = docs.select("doc_id", "text").union(extra)
    expected = {r.doc_id: by_hand(r.text) for r in texts.collect()}
    got = {r.doc_id: tuple(r)[1:7] for r in quality.judge_quality(texts).collect()}
    assert got == expected


def test_verdicts_agree_with_the_labels(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    rows = quality.document_quality(spark, medium).where("not base_failed").join(labels, "doc_id").collect()
    wrong = sum(r.kept != (r.quality == 1) for r in rows)
    assert wrong <= 0.03 * len(rows)


def test_no_documents(spark):
    assert quality.judge_quality(spark.createDataFrame([], "doc_id long, text string")).count() == 0
