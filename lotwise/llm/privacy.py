"""Replacement of personal data by surrogates, with DataFrame functions only.

Each distinct value found in the corpus gets one surrogate, made from a keyed
hash and shaped like the value: digits stand for digits, letters for letters of
the same script and case, names for names of the same gender.  The same value
has the same surrogate everywhere, so mentions still belong together.  Given and family
names are replaced each by itself: "Mr John Smith" and "Mr Smith" keep one family name,
and so do "John Smith" and "Smith" without a title in the same text.  Surrogates that
two values share, or that are a value of the corpus themselves, are made again
until none are left.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import attach, materialize, table

# Titles that show a name and its gender.
TITLES = {"f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
          "m": ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Господин"]}
# Given and family names to choose from, by script; family names suit any gender.
GIVEN = {("latin", "f"): "Ada Clara Elena Greta Helen Ines Julia Karin Laura Maria Nora Olivia Paula Rosa Sofia Vera".split(),
         ("latin", "m"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Leo Martin Oscar Paul Robert Simon".split(),
         ("cyrillic", "f"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
         ("cyrillic", "m"): "Антон Борис Виктор Денис Иван Максим Олег Павел".split()}
FAMILY = {"latin": "Abel Berg Costa Duran Engel Fabre Grant Hansen Keller Lambert Moreno Novak Ortiz Peters Roth Santos".split(),
          "cyrillic": "Бондаренко Гончар Доценко Коваль Кравец Мельник Пономар Шевченко".split()}

# A text may hold runs of a million letters, digits or dots.  So a repeated group gives
# nothing back ("++") or has a small limit, or else Java's matcher would call itself once
# for each repeat; and what can start anywhere in a run may only start at its beginning.
# Names come without the ending of "Smith's".
_NAME = r"\p{Lu}(?:\p{L}|['-](?=\p{L})(?!s(?!\p{L})))++"
_TITLED = rf"(?<![\p{{L}}])(?:{'|'.join(t for ts in TITLES.values() for t in ts)})\.? {_NAME}(?: {_NAME})?"
# One more digit of a phone number, and what may stand before it.
_DIGIT = r"(?:[ ./-]?\(?|\)[ ./-]?)\d"
_PHONES = [
    # North American, with or without a country code.
    r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}(?![\d])",
    # With a country code; first those with numbers of one length, so that no other number after them is taken along.
    rf"(?<![\p{{L}}\d+.,])(?:\+|00)(?:3[34](?: ?\(0\))?(?:{_DIGIT}){{9}}|(?:1|44(?: ?\(0\))?)(?:{_DIGIT}){{10}}|[1-9](?:{_DIGIT}){{7,14}})(?![\p{{L}}\d]|\.\d)",
    # French: 06 12 34 56 78.
    r"(?<![\p{L}\d+.,])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?![\p{L}\d]|[.,]\d)",
    # German and British: 0170 1234567, (030) 123 456, 030/123456, 020 7946 0958, and without gaps.
    r"(?<![\p{L}\d+.,])(?=\(?0(?:[ ()/-]{0,3}\d){7})(?:\(0[1-9]\d{1,4}\) ?|0[1-9]\d{1,4}(?: ?[/-] ?| ))\d{3,8}(?:[ -]\d{2,5}){0,2}(?![\p{L}\d]|[.,]\d)",
    r"(?<![\p{L}\d+.,])0[1-9]\d{8,10}(?![\p{L}\d]|[.,]\d)",
    # Spanish: 612 345 678, 612 34 56 78, 612345678.
    r"(?<![\p{L}\d+.,]|\d[ -])[6-9]\d\d(?:[ -]\d{3}[ -]\d{3}|(?:[ -]\d\d){3}|\d{6})(?![\p{L}\d]|[.,-]\d| \d{3}(?!\d))",
]
# Kinds of personal data, most specific first.
PATTERNS = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]{1,63}(?:\.[\p{L}0-9-]{1,63}){0,30}\.\p{L}{2,63}",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)",
    "card": r"(?<![\d])\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})(?![\d])",
    "iban": r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\d])",
    "phone": "|".join(_PHONES),
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": _TITLED,
}
# One group is used above; in the joint pattern it is the first one.
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# Cheap to test, and true for every text that ``ANY`` matches.
LIKELY = rf"[@0-9]|(?:{'|'.join(t for ts in TITLES.values() for t in ts)})\.? \p{{Lu}}"
LATIN, CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшщыэюя"


def _kind(value: Column) -> Column:
    out = F.lit(None).cast("string")
    for name, pattern in reversed(PATTERNS.items()):
        out = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(out)
    return out


def _number(digest: Column, at: Column | int) -> Column:
    """A number from 0 to 65535 at place ``at`` (from 0, 16 places) of a hex digest."""
    start = at * 4 + 1 if isinstance(at, Column) else F.lit(at * 4 + 1)
    return F.conv(F.substring(digest, start, F.lit(4)), 16, 10).cast("int")


def _pick(words: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, words)), number % len(words) + 1)


def _bare(number: Column) -> Column:
    return F.regexp_replace(number, "[^A-Z0-9]+", "")


def _same_shape(value: Column, digests: Column, numbered: Column) -> Column:
    """Each letter and digit replaced by another of its kind; the rest stays.  With
    ``numbered``, what stands between digits makes no difference to them."""

    def replaced(char: Column, position: Column) -> Column:
        at = F.when(numbered, F.length(_bare(F.substring(value, F.lit(1), position)))).otherwise(position)
        n = _number(F.element_at(digests, (F.floor(at / 16) % 4).cast("int") + 1), at % 16)
        latin, cyrillic = F.substring(F.lit(LATIN), n % len(LATIN) + 1, F.lit(1)), F.substring(F.lit(CYRILLIC), n % len(CYRILLIC) + 1, F.lit(1))
        letter = F.when(char.rlike(r"\p{IsCyrillic}"), cyrillic).otherwise(latin)
        return (F.when(char.rlike("[0-9]"), (n % 10).cast("string"))
                .when(char.rlike(r"\p{Lu}"), F.upper(letter)).when(char.rlike(r"\p{L}"), letter).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), replaced), "")


def _surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    numbered = kind.isin("card", "iban", "phone", "ssn")
    # One surrogate for all spellings of a number or an address.
    same = F.when(numbered, _bare(value)).when(kind == "email", F.lower(value)).otherwise(value)
    seed = F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), same)
    digests = F.array(*[F.sha2(F.concat(F.lit(str(i)), seed), 256) for i in range(4)])
    digest = F.element_at(digests, 1)
    shaped = _same_shape(value, digests, numbered)
    prefix = F.regexp_extract(value, r"^(?:\+|00)\d{1,3}(?=\D)|^\+\d|^\(?0", 0)  # stays as it is

    def name(words):
        # Two names joined by a hyphen once the plain ones run short.
        one, two = _pick(words, _number(digest, 1)), _pick(words, _number(digest, 2))
        return F.when(attempt > 3, F.concat_ws("-", one, two, F.initcap(F.substring(shaped, -4, 4)))).when(attempt > 0, F.concat_ws("-", one, two)).otherwise(one)

    def in_script(latin, cyrillic):
        return F.when(value.rlike(r"\p{IsCyrillic}"), name(cyrillic)).otherwise(name(latin))

    return (F.when(kind == "family", in_script(FAMILY["latin"], FAMILY["cyrillic"]))
            .when(kind == "given f", in_script(GIVEN["latin", "f"], GIVEN["cyrillic", "f"]))
            .when(kind == "given m", in_script(GIVEN["latin", "m"], GIVEN["cyrillic", "m"]))
            # The top-level domain "example" belongs to nobody.
            .when(kind == "email", F.regexp_replace(shaped, r"\.\p{L}+$", ".example"))
            .when(kind == "ip", F.concat_ws(".", *[(_number(digest, i) % 256).cast("string") for i in range(4)]))
            .when(kind == "phone", F.concat(prefix, _after(shaped, F.length(prefix))))
            .otherwise(shaped))


def _after(text: Column, n: Column) -> Column:
    return F.substring(text, n + 1, F.length(text))


def _name_parts(value: Column) -> Column:
    """The given name, if there is one, and the family name of a name with a title."""
    words = F.split(value, " ")
    given = F.when(F.regexp_extract(value, r"^\p{L}+", 0).isin(TITLES["f"]), "given f").otherwise("given m")
    last = F.struct(F.lit("family").alias("kind"), F.element_at(words, -1).alias("value"))
    return F.when(F.size(words) > 2, F.array(F.struct(given.alias("kind"), F.get(words, F.lit(1)).alias("value")), last)).otherwise(F.array(last))


def surrogates(values: DataFrame, key: str, attempts: int = 20) -> DataFrame:
    """Map distinct values (kind, value) to distinct surrogates that are no values."""
    values = values.select("kind", "value").distinct()
    parts = values.where("kind = 'name'").select(F.col("value").alias("whole"), F.posexplode(_name_parts(F.col("value"))).alias("at", "part")).select("whole", "at", "part.*")
    made = _part_surrogates(values.where("kind != 'name'").union(parts.select("kind", "value").distinct()), key, attempts)
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("at", "surrogate"))), lambda p: p["surrogate"])
    names = parts.join(made, ["kind", "value"]).groupBy(F.col("whole").alias("value")).agg(ordered.alias("parts")).select(
        "value", F.concat(F.regexp_extract("value", r"^\p{L}+\.? ", 0), F.array_join("parts", " ")).alias("surrogate"))
    return made.where(~F.col("kind").isin("family", "given f", "given m")).select("value", "surrogate").union(names)


def _part_surrogates(values: DataFrame, key: str, attempts: int) -> DataFrame:
    values = values.withColumn("attempt", F.lit(0))
    owner = F.struct("kind", "value")
    for _ in range(attempts):
        made = materialize(values.withColumn("surrogate", _surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key)), "surrogates")
        first = made.groupBy("surrogate").agg(F.min(owner).alias("owner"), F.count("*").alias("n"))
        taken = made.select(F.col("value").alias("surrogate")).distinct().withColumn("taken", F.lit(True))
        clash = materialize(first.join(taken, "surrogate", "left").where("n > 1 or taken"), "clashes")
        if clash.isEmpty():
            return made.select("kind", "value", "surrogate")
        values = made.join(clash, "surrogate", "left").select(
            "kind", "value", (F.col("attempt") + F.when(F.col("taken") | (owner != F.col("owner")), 1).otherwise(0)).alias("attempt"))
    raise RuntimeError(f"surrogates still clash after {attempts} attempts")


def _replace_names(gaps: Column, names: Column) -> tuple[Column, Column]:
    """``gaps`` with each of ``names`` (name, surrogate) replaced, and how many were."""
    # Longer names first; names hold only letters, hyphens and apostrophes.
    words = F.transform(names, lambda n: n["name"])
    by_length = F.reverse(F.array_sort(F.transform(words, lambda w: F.struct(F.length(w).alias("n"), w.alias("word")))))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.transform(by_length, lambda w: w["word"]), "|"), F.lit(r")(?!\p{L})"))

    def replaced(gap: Column) -> Column:
        new = F.transform(F.regexp_extract_all(gap, pattern, F.lit(0)), lambda w: F.get(names, F.array_position(words, w).cast("int") - 1)["surrogate"])
        return F.array_join(F.flatten(F.zip_with(F.split(gap, pattern, -1), new, lambda g, n: F.array(g, F.coalesce(n, F.lit(""))))), "")

    found = F.aggregate(gaps, F.lit(0), lambda n, gap: n + F.size(F.regexp_extract_all(gap, pattern, F.lit(0))))
    return F.when(F.size(names) > 0, F.transform(gaps, replaced)).otherwise(gaps), F.when(F.size(names) > 0, found).otherwise(0)


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced, and ``n_replaced``.

    Finds e-mail and IP addresses, card and account numbers, phone and social
    security numbers, and names after a title; these names are then replaced wherever
    else the text has them, counted word by word.  ``key`` decides the surrogates: keep it
    secret, and use one key where texts must stay linkable.  Null and empty texts
    stay as they are; repeated rows are replaced alike; all other columns are kept,
    except that an existing ``n_replaced`` is overwritten.
    """
    columns = [c for c in documents.columns if c != "n_replaced"]
    documents = documents.select(*columns)
    likely = F.coalesce(F.col("text").rlike(LIKELY) & F.col("text").rlike(ANY), F.lit(False))
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    with_data = documents.where(likely).withColumn("__text_key", F.md5("text"))
    mentions = materialize(
        with_data.select("__text_key", F.posexplode(found).alias("at", "value")).distinct().withColumn("kind", _kind(F.col("value"))),
        "mentions")
    # The words of a name and of its surrogate, without the title.
    pairs = F.slice(F.zip_with(F.split("value", " "), F.split("surrogate", " "), lambda n, s: F.struct(n.alias("name"), s.alias("surrogate"))), 2, 2)
    replaced = (mentions.join(surrogates(mentions, key), "value").groupBy("__text_key")
                .agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("__new"),
                     F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("kind") == "name", pairs))))).alias("__names")))
    joined = attach(with_data, materialize(replaced, "replacements"), "__text_key", "inner", 3 * F.size("__new") + 2 * F.size("__names"))
    gaps, n_names = _replace_names(F.split("text", ANY, -1), F.col("__names"))
    text = F.array_join(F.flatten(F.zip_with(
        gaps, F.col("__new"), lambda gap, new: F.array(gap, F.coalesce(new["surrogate"], F.lit(""))))), "")
    changed = joined.select(*[text.alias(c) if c == "text" else F.col(c) for c in columns], (F.size("__new") + n_names).alias("n_replaced"))
    return documents.where(~likely).withColumn("n_replaced", F.lit(0)).union(changed)


def surrogate_key() -> str:
    """The key in the environment variable ``SURROGATE_KEY``.  Without it, a new random
    one: then nobody can tell what a surrogate stands for, and runs can't be linked."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def documents_without_personal_data(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates in place of personal data; see ``surrogate_key``."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    return replace_personal_data(documents, key or surrogate_key())
