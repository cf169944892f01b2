"""Byte-pair encoding of texts by a trie of their words, and decoding.

The last token of a word's encoding depends only on the word so far: it is the one
token that ends there and that no merge would join or tear across the border to the
token before it.  So each node of a trie, which stands for a prefix, holds the last
token of its prefix and the node where that token starts.  Going down the trie, each
node's state follows from those above it, and words that begin alike share the work.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from lotwise.llm.common import batch_of, slices, table

# Above these sizes a worker process forgets what it has learned and starts anew.
MAX_NODES = 800_000
MAX_CHUNKS = 500_000

_ENCODED = "doc_id long, ids binary"
_DECODED = "doc_id long, text string"
_DIGEST = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1
    characters stand for themselves, the others are counted up from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Tokens:
    """Ids of tokens by their bytes, and the most bytes of a token with a given end."""

    def __init__(self, ids: dict[bytes, int]):
        self.ids = ids
        self.longest: dict[bytes, int] = {}  # by the last three bytes
        for data in ids:
            self.longest[data[-3:]] = max(len(data), self.longest.get(data[-3:], 0))


class Merges:
    """The merge table of a vocabulary, and which tokens may stand side by side."""

    def __init__(self, model: dict):
        vocab, letters, suffix = model["vocab"], byte_letters(), model.get("end_of_word_suffix") or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.rank, self.parts = {}, {}  # (left, right) -> rank; token -> (rank, left, right)
        for rank, (left, right) in enumerate(pairs):
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.parts[vocab[left + right]] = (rank, *pair)
        self.apart = lru_cache(1 << 18)(self._apart)
        # Tokens by their bytes: those inside a word, and those at its end.
        inner, final = {}, {}
        for text, token in vocab.items():
            ends = bool(suffix) and text.endswith(suffix)
            data = text.removesuffix(suffix) if ends else text
            if not data or not letters.keys() >= set(data):
                continue
            made = self.parts.get(token)
            if made is None and len(data) > 1 or made and not self._apart(made[1], made[2], made[0]):
                continue  # no text is ever encoded so
            (final if ends else inner)[bytes(map(letters.__getitem__, data))] = token
        self.inner, self.final = Tokens(inner), Tokens(final if suffix else inner)

    def _apart(self, left: int, right: int, until: float = float("inf")) -> bool:
        """Whether no merge with a rank below ``until`` joins two neighbouring tokens.

        Their merges are undone from the last one back; at each point in time, the two
        tokens that touch must not be a pair that was due by then.
        """
        while True:
            if self.rank.get((left, right), until) < until:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and a[0] > b[0]:
                until, left = min(until, a[0]), a[2]
            else:  # of equal pairs, the left one is merged first
                until, right = min(until, b[0] + 1), b[1]


class WordTrie:
    """Encodings of words; prefixes that words share are encoded once."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.code = [i.to_bytes(4, "little") for i in range(1 + max(map(max, (merges.inner.ids.values(), merges.final.ids.values()))))]
        self.forget()

    def forget(self) -> None:
        self.child: dict[int, int] = {}  # node << 8 | byte -> node
        self.last = [-1]  # per node: the last token of its prefix
        self.start = [0]  # per node: the node at which that token starts

    def _last_token(self, prefix: bytes, path: list[int], tokens: Tokens) -> tuple[int, int]:
        """The last token of ``prefix`` and the node before it; ``path`` are the nodes above."""
        ids, last, apart = tokens.ids, self.last, self.merges.apart
        for at in range(max(0, len(prefix) - tokens.longest.get(prefix[-3:], 2)), len(prefix)):
            token = ids.get(prefix[at:])
            if token is not None and (not at or apart(last[path[at]], token)):
                return token, path[at]
        raise ValueError("the vocabulary lacks single bytes")

    def encode(self, words: set[bytes]) -> dict[bytes, bytes]:
        """The token ids of each word, little-endian.  In sorted order, words visit the
        trie depth first, and each goes on from the last node it shares with the one before."""
        if len(self.last) > MAX_NODES:
            self.forget()
        child, last, start, code, out = self.child, self.last, self.start, self.code, {}
        inner, final = self.merges.inner, self.merges.final
        path, before = [0], b""
        for word in sorted(words):
            shared, most = 0, min(len(word), len(path)) - 1
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del path[shared + 1:]
            node = path[-1]
            for depth in range(shared, len(word) - 1):
                edge = node << 8 | word[depth]
                node = child.get(edge)
                if node is None:
                    token, begin = self._last_token(word[:depth + 1], path, inner)
                    node = child[edge] = len(last)
                    last.append(token)
                    start.append(begin)
                path.append(node)
            token, node = self._last_token(word, path, final)
            ids = code[token]
            while node:
                ids = code[last[node]] + ids
                node = start[node]
            out[word], before = ids, word
        return out


class SubwordCoder:
    """Encodes texts as the tokenizer file at ``path`` says, and decodes ids.

    The file must name byte-level pairs, drop white space and ignore case.  Texts are
    cut at spaces and line ends into chunks, which are remembered.
    """

    _FOLD = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 10 else c for c in range(256))
    # Texts that may name a special token, or combine a letter with a mark, keep their
    # case until they are cut: some letters combine in lower case alone.
    _CASED = re.compile(rb"<\||[\xcc\xcd]").search
    # Lines with a character beyond these; the others are cut by the file's own pattern alone.
    _ODD = re.compile(r"^[!-~À-ÖØ-öø-ÿ]*[^\n!-~À-ÖØ-öø-ÿ][^\n]*", re.M)

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = spec["pre_tokenizer"]["pretokenizers"]
        pattern = next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")
        self.cut = regex.compile(rf"\n|{pattern}").findall
        self.trie = WordTrie(Merges(spec["model"]))
        self.letters = byte_letters()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = {t.content: i.to_bytes(4, "little") for i, t in added.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if added else lambda t: [t]
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[bytes, bytes] = {b"": b""}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, little-endian with 4 bytes each."""
        data = [(text or "").encode() for text in texts]
        chunks = [(d.replace(b"\n", b" ") if self._CASED(d) else d.translate(self._FOLD)).split(b" ") for d in data]
        if len(self.known) > MAX_CHUNKS:
            self.known = {b"": b""}
        self._learn(set().union(*chunks).difference(self.known))
        return [b"".join(map(self.known.__getitem__, c)) for c in chunks]

    def _learn(self, new: set[bytes]) -> None:
        lines = b"\n".join(new)
        odd = {line.encode() for line in self._ODD.findall(lines.decode())}
        if b"<|" in lines:
            odd.update(chunk for chunk in new if b"<|" in chunk)
        plain = list(new - odd)
        pieces = self.cut(b"\n".join(plain).decode().lower())
        others = {chunk: self._cut_any(chunk.decode()) for chunk in odd}
        words = set(pieces).union(*others.values())
        data = {word: word.encode() for word in words.difference(self.special, ["\n"])}
        encoded = self.trie.encode(set(data.values()))
        ids = {word: encoded[d] for word, d in data.items()} | self.special | {"\n": b""}
        for chunk, part in others.items():
            self.known[chunk] = b"".join(map(ids.__getitem__, part))
        if plain:
            parts = list(map(ids.__getitem__, pieces))
            ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
            ends = [*ends[[n for n, piece in enumerate(pieces) if piece == "\n"]].tolist(), int(ends[-1])]
            joined = b"".join(parts)
            self.known.update(zip(plain, map(joined.__getitem__, map(slice, [0, *ends], ends))))

    def _cut_any(self, text: str) -> list[str]:
        """The words and special tokens of any chunk, by the tokenizer's own steps."""
        out: list[str] = []
        for part in self.at_special(text):
            if part in self.special:
                out.append(part)
            elif part:
                words = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part))
                out.extend(bytes(map(self.letters.__getitem__, word)).decode() for word, _ in words)
        return out

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids``, special ones included, with spaces between."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(2)
def coder(path: str) -> SubwordCoder:
    """One coder for each worker process, so that tasks share what it has learned."""
    return SubwordCoder(path)


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of each document (doc_id, text), without special tokens around them.

    Returns doc_id and ids, little-endian with 4 bytes each.  ``tokenizer_path`` names a
    tokenizers JSON file that every machine must have (see ``SubwordCoder``).  A null or
    empty text has no ids; repeated rows are encoded each; other columns are ignored;
    no rows in, no rows out.
    """

    def run(batches):
        for rows in slices(batches):
            yield batch_of(list(zip(rows["doc_id"], coder(tokenizer_path).encode(rows["text"]))), _ENCODED)

    return documents.select("doc_id", "text").mapInArrow(run, _ENCODED)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """The texts (doc_id, text) that encoded documents (doc_id, ids) stand for; null ids
    give an empty text."""

    def run(batches):
        for rows in slices(batches):
            yield batch_of([(i, coder(tokenizer_path).decode(ids or b"")) for i, ids in zip(rows["doc_id"], rows["ids"])], _DECODED)

    return encoded.select("doc_id", "ids").mapInArrow(run, _DECODED)


def token_digests(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """The number of tokens of each document, a digest of its ids and one of the text
    decoded from them; for comparing corpora without moving them.  Rows are treated as
    by ``encode_documents``."""

    def run(batches):
        for rows in slices(batches):
            code, out = coder(tokenizer_path), []
            for doc_id, ids in zip(rows["doc_id"], code.encode(rows["text"])):
                text = code.decode(ids).encode()
                out.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text).hexdigest()))
            yield batch_of(out, _DIGEST)

    return documents.select("doc_id", "text").mapInArrow(run, _DIGEST)


def document_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(table(spark, base_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
