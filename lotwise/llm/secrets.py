"""Search for secrets in texts: fixed patterns, and literals assigned to
sensitive names.

The second search reads source and configuration syntax as pairs of a name and
literals.  It finds a target (``name =``, ``"name":``, ``settings["name"] =``, also with a
type, as in ``name: str =``, or several names, as in ``a = b =``) and then reads the
expression after it token by token: strings with prefixes, triple quotes, parentheses,
parts joined by ``+`` or standing side by side, bare values, and YAML blocks.  A call's result is not a
literal.  ``key="name" value="..."`` names its value too.  A name in an expression stands
for the literals it was assigned, so a secret is found through the constant that
holds it.  A literal counts as secret by how sensitive its names are and how random
it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.common import slices, table

KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMED = re.compile("password|passwd|secret|token|api_?key", re.I | re.A)

# A type such as str, Optional[str], string | null or &'static str.
_TYPE = r"""[&*]?(?:'\w+[ ])?[A-Za-z_$][\w$.]{0,80}(?:[<\[][^"=\n]{0,80}?[>\]]+)?[?!]?(?:\[\])?"""
_TARGET = re.compile(rf"""
    (?<![\w$.-]) ["']? (?P<name>[A-Za-z_$][\w$.-]{{0,80}}) ["']? \]?
    # Types and further names, if another "=" follows that can't be the end of a value.
    (?P<more> (?: (?: [?!]?[ \t]*:(?!:)[ \t]*{_TYPE}(?:[ ]?\|[ ]?{_TYPE}){{0,5}} | [ \t]*=(?!=)[ \t]*[A-Za-z_$][\w$.-]{{0,80}} | [ \t]+string )
        (?= [ \t]+=(?![=>~]) | =["'][^\s"',;:(){{}}\[\]<>] ) ){{0,8}} )
    [ \t]* (?:=>|:=|=(?!=)|:(?!:)) [ \t]*
    (?: [|>][+-]?[ \t]*\n (?P<indent>[ \t]+) (?P<block>\S[^\n]*(?:\n(?P=indent)[^\n]+)*) | (?=[^\s,;)\[\]{{}}<>]) )""", re.X | re.A)
_TOKEN = re.compile(r"""
    (?P<open>\([ \t\n]*)
    | (?:[rbfuRBFU]{1,2}(?=["']))?
      (?: \"""(?P<long>[\s\S]*?)\""" | \'\'\'(?P<long_single>[\s\S]*?)\'\'\'
        | "(?P<double>(?:[^"\\\n]|\\.)*)" | '(?P<single>(?:[^'\\\n]|\\.)*)' )
    | (?P<bare>[^\s"',;(){}\[\]<>]+)""", re.X | re.A)
_PLUS = re.compile(r"[ \t]*\+[ \t]*(?:\\?\n[ \t]*)?")
_BESIDE = re.compile(r"""\s*(?=[rbfuRBFU]{0,2}["'])""")
_BLOCK_VALUE = re.compile(r"^[ \t]*(\S+)[ \t]*$", re.M)
_IDENTIFIER = re.compile(r"[A-Za-z_$][\w$.]*\Z", re.A)
_CHAINED = re.compile(r"=[ \t]*([A-Za-z_$][\w$.-]*)", re.A)
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", re.A)

# How strongly a part of a name suggests that its value is secret.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3,
             "token": 2, "apikey": 3, "auth": 2, "private": 1, "access": 1, "api": 1, "key": 1, "signature": 1}
# Values that stand in for a secret.
PLACEHOLDERS = re.compile(r"(?i)(change.?me|example|placeholder|your[-_ ]|xxx|\*\*\*|<.*>|\$\{|\{\{|%\(|none\Z|null\Z|true\Z|false\Z)")


def _name_score(name: str) -> int:
    return sum(SENSITIVE.get(part.lower(), 0) for part in dict.fromkeys(_NAME_PARTS.findall(name)))


def _value_score(value: str) -> float:
    """0 to about 4: the bits per character of a value that mixes kinds of characters."""
    if len(value) < 8 or " " in value or PLACEHOLDERS.search(value):
        return 0.0
    kinds = sum(bool(re.search(k, value)) for k in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    counts = Counter(value).values()
    bits = -sum(c / len(value) * math.log2(c / len(value)) for c in counts)
    return bits if kinds > 1 else bits / 2


def _expression(text: str, at: int, known: dict[str, int]) -> tuple[list[tuple[int, int]], list[int], int]:
    """The literals in the expression that starts at ``at``, the earlier assignments
    whose names it holds, and where it ends."""
    found, used, bare, inside, joined = [], [], [], False, False
    while token := _TOKEN.match(text, at):
        kind, at = token.lastgroup, token.end()
        if kind == "open":
            inside = True
            continue
        if kind == "bare":
            start, end = token.span()
            if text[end:end + 1] == "(":  # a call
                break
            if text[end:end + 1] in ("'", '"') and text[end - 1] == "+":
                at = end = end - 1
            value = text[start:end]
            if _IDENTIFIER.match(value) and value in known:
                used.append(known[value])
            else:
                bare.append((start, end))
        else:
            found.append(token.span(kind))
        more = _PLUS.match(text, at) or (inside and kind != "bare" and _BESIDE.match(text, at))
        if not more:
            break
        at, joined = more.end(), True
    # What is joined without quotes is a name, not a value.
    return found if joined else found + bare, used, at


def assigned_literals(text: str, threshold: float = 5.0) -> list[tuple[int, int]]:
    """Spans of literals that reach sensitive names, in order."""
    known: dict[str, int] = {}  # the last assignment of each name
    assignments, scores = [], []
    at, label, label_end = 0, "", -1
    while m := _TARGET.search(text, at):
        if m["block"]:
            spans = [(m.start("block") + v.start(1), m.start("block") + v.end(1)) for v in _BLOCK_VALUE.finditer(m["block"])]
            used, at = [], m.end()
        else:
            spans, used, at = _expression(text, m.end(), known)
        targets = [m["name"], *_CHAINED.findall(m["more"])]
        if m["name"].lower() == "value" and label and not text[label_end:m.start()].strip(" \t\n,;"):
            targets.append(label)
        known.update(dict.fromkeys(targets, len(assignments)))
        assignments.append((spans, used))
        # What looks like a type can be a name, as in "note: password = ...".
        scores.append(max(map(_name_score, (*targets, *re.findall(r"[\w$.-]+", m["more"])))))
        label = text[slice(*spans[0])] if spans and m["name"].lower() in ("key", "name", "id") else ""
        label_end = at
    # Names are assigned before they are used, so one pass back reaches every constant.
    for n in reversed(range(len(assignments))):
        for earlier in assignments[n][1]:
            scores[earlier] = max(scores[earlier], scores[n])
    return sorted(s for (spans, _), score in zip(assignments, scores) if score >= 2
                  for s in spans if score + _value_score(text[slice(*s)]) >= threshold)


def find_spans(text: str | None) -> list[tuple[int, int, int]]:
    """(start, index in ``KINDS``, end) of every secret, in code points, in order."""
    if not text:
        return []
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if "=" in text or ":" in text:
        if _NAMED.search(text):
            found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(start, 3, end) for start, end in assigned_literals(text)]
    return sorted(found)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Every secret per document: doc_id and ``spans``, texts of the form
    kind:start:end (code points, end exclusive) in order of start, then kind.

    Null and empty texts have none; repeated rows are searched alike; columns
    other than doc_id and text are ignored.
    """
    import pyarrow as pa

    def run(batches):
        for rows in slices(batches):
            spans = [[f"{KINDS[k]}:{s}:{e}" for s, k, e in find_spans(text)] for text in rows["text"]]
            yield pa.RecordBatch.from_arrays([pa.array(rows["doc_id"], pa.int64()), pa.array(spans, pa.list_(pa.string()))],
                                             names=["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, spans array<string>")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and place of the secrets in every document."""
    base = F.filter("spans", lambda s: ~s.startswith("literal:"))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")

    return find_secrets(table(spark, base_dir, "documents")).select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans"))
