"""All personal data below is made up for these tests."""
import re
import time

from lotwise.llm.privacy import documents_without_personal_data, replace_personal_data, surrogates


def test_surrogates_have_the_shape_of_what_they_replace(spark):
    texts = ["Mail user55@mail7.example.com or +1 (017) 555-7713.", "4952935900253052", None, "", "no data, 12 words",
             "At 97.51.17.173: Mrs. Anna Smith, Mr Smith, Госпожа Петрова; 123-45-6789", "again user55@mail7.example.com"]
    docs = spark.createDataFrame([(i, t, "keep") for i, t in enumerate(texts)] * 2, "doc_id long, text string, value string")
    rows = replace_personal_data(docs, "key").collect()
    assert len(rows) == 14 and all(r.value == "keep" for r in rows)
    new = {r.doc_id: r for r in rows}
    assert [new[i].n_replaced for i in range(7)] == [2, 1, 0, 0, 0, 5, 1]
    assert [new[i].text for i in (2, 3, 4)] == texts[2:5]
    mail = re.fullmatch(r"Mail ([a-z]{4}\d\d@[a-z]{4}\d\.[a-z]{7}\.example) or \+1 \(\d{3}\) \d{3}-\d{4}\.", new[0].text)
    assert mail and new[6].text == "again " + mail[1]
    assert re.fullmatch(r"\d{16}", new[1].text)
    assert re.fullmatch(r"At \d+(\.\d+){3}: Mrs\. \w+ [\w-]+, Mr [\w-]+, Госпожа [а-яА-Я-]+; \d{3}-\d\d-\d{4}", new[5].text)
    for value in ("user55", "017", "4952935900253052", "97.51.17.173", "Anna", "Smith", "Петрова", "123-45-6789"):
        assert not any(value in (r.text or "") for r in rows)


def test_names_belong_together_with_and_without_a_title(spark):
    texts = ["Smith called. Mr John Smith came; Mr Smith's dog and John Smith left. Smith-led, Smithson, John's.", "Smith alone", "Frau Smith"]
    rows = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    new = re.fullmatch(r"(?P<f>[\w-]+) called\. Mr (?P<g>[\w-]+) (?P=f) came; Mr (?P=f)'s dog and (?P=g) (?P=f) left\. (?P=f)-led, Smithson, (?P=g)'s\.", rows[0].text)
    assert new and {new["f"], new["g"]}.isdisjoint({"John", "Smith"}) and rows[0].n_replaced == 7
    assert rows[1].text == "Smith alone" and rows[2].text == f"Frau {new['f']}"


def test_numbers_of_many_countries(spark):
    numbers = ["+49 170 1234567", "+33 6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78", "0612345678", "+34 612 345 678", "612 345 678", "612 34 56 78",
               "612345678", "+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958", "0170 1234567", "(030) 1234567", "030/123456", "0049 30 123456",
               "+358 40 1234567", "3782 822463 10005", "378282246310005"]
    others = ["01.02.2023 10:15", "2023-01-02", "1 612 345 678", "1.234.567,89", "a0612345678f", "12 345", "0.123456789"]
    docs = spark.createDataFrame([(i, f"x {n}, 12 y") for i, n in enumerate(numbers + others)], "doc_id long, text string")
    rows = replace_personal_data(docs, "key").orderBy("doc_id").collect()
    for number, row in zip(numbers, rows):
        shape = re.sub(r"\\?\d", r"\\d", re.escape(number))
        assert row.n_replaced == 1 and number not in row.text and re.fullmatch(f"x {shape}, 12 y", row.text), (number, row.text)
    assert [r.text for r in rows[len(numbers):]] == [f"x {n}, 12 y" for n in others]


def test_spellings_of_one_number_or_address_stay_one(spark):
    texts = ["(017) 555-7713, a.b@mail.com, 4952935900253052", "017 555 7713, A.b@Mail.com, 4952-9359-0025-3052"]
    rows = replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key").orderBy("doc_id").collect()
    bare = [re.sub(r"[^a-z0-9@,]", "", r.text.lower()) for r in rows]
    assert bare[0] == bare[1] and not set(bare[0].split(",")) & {"0175557713", "ab@mailcom", "4952935900253052"}


def test_runs_of_a_million_characters(spark):
    million = 10 ** 6
    texts = ["Mr " + "A" * million, "Mr " + "Ab-" * million, "a" * million, "a." * million, "x@" + "a." * million, "7" * million, "7 " * million,
             "f7" * million, "(0" * million, "+1" * million, "DE12 " * million, "a@" * million, "1." * million]
    docs = spark.createDataFrame([(i, t + " Mail user55@mail7.example.com") for i, t in enumerate(texts)], "doc_id long, text string")
    started = time.monotonic()
    rows = replace_personal_data(docs.repartition(8), "key").selectExpr("doc_id", "n_replaced", "contains(text, 'user55') as kept").collect()
    assert time.monotonic() - started < 120
    assert len(rows) == len(texts) and not any(r.kept for r in rows)


def test_surrogates_stay_distinct(spark):
    names = [("name", f"Mr {chr(65 + i)}{chr(97 + j)}") for i in range(20) for j in range(20)]
    rows = surrogates(spark.createDataFrame(names, "kind string, value string"), "key").collect()
    assert len({r.surrogate for r in rows}) == len(names) == len(rows)
    assert not {r.surrogate for r in rows} & {r.value for r in rows}


def test_no_value_is_left_and_clean_documents_stay(spark, odd):
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = documents_without_personal_data(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(before)
    planted = re.compile(r"\S+@mail\d\S*\.com|\b\d{16}\b|\+1 \(\d{3}\) 555-\d{4}|\b\d+\.\d+\.\d+\.\d+\b")
    for r in rows:
        old = planted.findall(before[r.doc_id] or "")
        assert all(value not in r.text for value in old)
        assert old or r.text == before[r.doc_id]
    assert replace_personal_data(spark.createDataFrame([], "doc_id long, text string"), "k").count() == 0
