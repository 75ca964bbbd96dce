"""Personal data in texts: spans by fixed rules, and more by a tagger that learned from them.

The rules find well-formed addresses and numbers. The tagger is trained on spans that the rules
mark in a sample, and adds spans that look alike but break a rule. It reads overlapping windows;
each character takes its tag from the window that has it in the middle, so a text gets one
sequence of tags however long it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField
from pyspark.sql.types import _parse_datatype_string as parse_type

from .tagger import PADDING, Tagger, char_codes
from .texts import map_texts

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# From within a run of digits no match is possible that fails from its start.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

MIDDLE, MARGIN = 32, 16
SAMPLE_TEXTS = 600
SAMPLE_WINDOWS = 4_000
LONGEST_SAMPLED = 20_000


def emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """(kind, start, end) in code points, by start and then in the order of KINDS."""
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return ordered(found)


def ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes (time, window) of the windows that can hold personal data, and where they start.

    Every kind needs a digit or an @, so the other windows are known to hold none.
    """
    codes = char_codes(text)
    n = -(-len(codes) // MIDDLE)
    padded = np.full(n * MIDDLE + 2 * MARGIN, PADDING)
    padded[MARGIN : MARGIN + len(codes)] = codes
    cut = np.lib.stride_tricks.sliding_window_view(padded, MIDDLE + 2 * MARGIN)[::MIDDLE]
    held = np.flatnonzero((((cut >= 48) & (cut <= 57)) | (cut == 64)).any(axis=1))
    return cut[held].T, held * MIDDLE


def tags_of(spans: list[Span], length: int) -> np.ndarray:
    tags = np.zeros(length, np.int64)
    for kind, start, end in reversed(spans):
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start] -= 1
    return tags


def drawn(held: np.ndarray, most: int) -> np.ndarray:
    """At most ``most`` places in ``held``, drawn at random. True ones go first, up to half of them,
    or more if there are too few others."""
    if len(held) <= most:
        return np.arange(len(held))
    places = np.random.default_rng(0).permutation(len(held))
    holding, others = places[held[places]], places[~held[places]]
    holding = holding[: max(most - most // 2, most - len(others))]
    return np.sort(np.concatenate([holding, others[: most - len(holding)]]))


def train(texts: Sequence[str], sample_windows: int = SAMPLE_WINDOWS) -> Tagger | None:
    """A tagger for the spans that the rules mark in these texts; None if they mark none.

    It learns from at most ``sample_windows`` windows, drawn from all texts, half of them with
    spans where there are enough.
    """
    codes, tags = [], []
    for text in texts:
        cut, starts = windows(text)
        own = np.concatenate([np.zeros(MARGIN, np.int64), tags_of(rule_spans(text), len(text)), np.zeros(MIDDLE + MARGIN, np.int64)])
        codes.append(cut)
        tags.append(own[starts[None, :] + np.arange(MIDDLE + 2 * MARGIN)[:, None]])
    if not any(t.any() for t in tags):
        return None
    tagger = Tagger(2 * len(KINDS) + 1)
    every = np.concatenate(tags, axis=1)
    chosen = drawn(every.any(axis=0), sample_windows)
    tagger.fit(np.concatenate(codes, axis=1)[:, chosen], every[:, chosen])
    return tagger


def train_on(
    df: DataFrame, text: str = "text", doc_id: str = "doc_id", sample_texts: int = SAMPLE_TEXTS,
    sample_windows: int = SAMPLE_WINDOWS, longest_text: int = LONGEST_SAMPLED,
) -> Tagger | None:
    """Train on at most ``sample_texts`` texts with a digit or an @, those with the least id hashes.

    Texts of more than ``longest_text`` characters are not sampled, because one could weigh as much
    as all others. Of the sampled texts, at most ``sample_windows`` windows are learned from.
    """
    held = df.select(F.xxhash64(f"`{doc_id}`").alias("order"), F.col(f"`{text}`").alias("text")).where(F.col("text").rlike("[0-9@]"))
    short = held.where(F.length("text") <= longest_text)
    # The hashes are picked first, so that each task sends numbers and no texts that are not needed.
    chosen = [row.order for row in short.select("order").orderBy("order").limit(sample_texts).collect()]
    sample = short.where(F.col("order").isin(chosen)).orderBy("order", "text").limit(sample_texts)
    return train([row.text for row in sample.collect()], sample_windows)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The tagger's spans in each text, from the middles of its windows put together."""
    cut = [windows(text) for text in texts]
    counts = [len(starts) for _, starts in cut]
    codes = np.concatenate([codes for codes, _ in cut], axis=1)
    decoded = [tagger.decode(codes[:, i : i + 512])[MARGIN : MARGIN + MIDDLE] for i in range(0, codes.shape[1], 512)]
    middles = np.concatenate([np.zeros((MIDDLE, 0), np.int64), *decoded], axis=1)
    out, at = [], 0
    for text, (_, starts), n in zip(texts, cut, counts, strict=True):
        tags = np.zeros(len(text) + MIDDLE, np.int64)
        tags[starts[None, :] + np.arange(MIDDLE)[:, None]] = middles[:, at : at + n]
        at += n
        out.append(_spans(text, tags[: len(text)]))
    return out


def _spans(text: str, tags: np.ndarray) -> list[Span]:
    """Runs of one kind; a first-character tag starts a new run. Runs without digit or @ go."""
    kinds = (tags + 1) // 2
    starts = np.flatnonzero((kinds > 0) & ((np.diff(kinds, prepend=0) != 0) | (tags % 2 == 1)))
    ends = np.flatnonzero((kinds > 0) & ((np.diff(kinds, append=0) != 0) | (np.append(tags[1:], 0) % 2 == 1))) + 1
    found = [(KINDS[kinds[a] - 1], int(a), int(b)) for a, b in zip(starts, ends, strict=True)]
    return [s for s in found if s[2] - s[1] >= 7 and re.search("[0-9@]", text[s[1] : s[2]])]


def all_spans(texts: list[str], tagger: Tagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans by rule, and those with the tagger's that touch none of them."""
    found = []
    more = tagged_spans(texts, tagger) if tagger and texts else [[]] * len(texts)
    for text, extra in zip(texts, more, strict=True):
        base = rule_spans(text)
        found.append((base, ordered(base + [s for s in extra if all(s[2] <= b[1] or s[1] >= b[2] for b in base)])))
    return found


def find(df: DataFrame, tagger: Tagger | None, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns plus ``base`` and ``spans``: arrays of (kind, start, end).

    ``base`` has the spans by rule, ``spans`` also those the tagger adds. Offsets count code
    points of the whole text; the end is exclusive. Null and empty texts have no spans.
    """
    kind = parse_type("array<struct<kind: string, start: int, end: int>>")
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def start():
        def run(texts: pa.Array) -> list[pa.Array]:
            held = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False))
            rows: list[tuple] = [((), ())] * len(texts)
            for i, spans in zip(held, all_spans(texts.take(pa.array(held)).to_pylist(), tagger), strict=True):
                rows[i] = spans
            return [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row[side]] for row in rows], type=arrow) for side in (0, 1)]

        return run

    return map_texts(df, text, keep, [StructField("base", kind), StructField("spans", kind)], start)


def redact(df: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """The same rows and columns with each span of the text replaced by its kind, as in <EMAIL>.

    Null texts stay null.
    """
    keep = [c for c in df.columns if c != text]

    def start():
        def run(texts: pa.Array) -> list[pa.Array]:
            held = pc.match_substring_regex(texts, "[0-9@]")
            found = texts.filter(held).to_pylist()
            changed = [_masked(t, spans) for t, (_, spans) in zip(found, all_spans(found, tagger), strict=True)]
            return [pc.replace_with_mask(texts, held, pa.array(changed, type=texts.type))]

        return run

    present = df.withColumn("__null", F.col(f"`{text}`").isNull())
    masked = map_texts(present, text, [*keep, "__null"], [StructField(text, StringType())], start)
    return masked.withColumn(text, F.when(~F.col("__null"), F.col(f"`{text}`"))).select(*(f"`{c}`" for c in df.columns))


def _masked(text: str, spans: list[Span]) -> str:
    parts, done = [], 0
    for kind, start, end in spans:
        if end > done:
            parts += [text[done:start], f"<{kind.upper()}>"] if start >= done else []
            done = end
    return "".join([*parts, text[done:]])
