"""Personal data in texts: fixed forms, and identifiers in other forms that their context gives away.

Addresses and numbers of fixed forms are the seeds. The words around them are patterns, such as
the two words before. A pattern is trusted for a kind of data if nearly all identifiers that it
surrounds, anywhere in the corpus, are known to be of that kind. Whatever else it surrounds then
counts as known too, so that further patterns may be trusted in the next round. Spark keeps the
patterns and identifiers as the edges of a graph, and scores it in each round by grouping and
joining. At the end, identifiers in trusted patterns are added to those of fixed forms.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.words import text_slices
from skyledger.operators.hot_keys import join_groups
from skyledger.tables import table_path

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)

#: Different known identifiers that a pattern needs, and their share of all that it surrounds.
MIN_KNOWN = 5
MIN_SHARE = 0.8
ROUNDS = 3
#: Characters before and after an identifier in which the words around it are looked for.
REACH = 100

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: A dotted number with up to four parts. Only those with four are addresses.
DOTTED = re.compile(r"[0-9]++((?:\.[0-9]++){0,3}+)")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Identifiers in other forms: written-out or local addresses, numbers in groups, long addresses.
OTHER_DOMAIN = re.compile(r"(?: ?[(\[]at[)\]] ?|@)[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)*+")
OTHER_NUMBER = re.compile(r"\(?[0-9](?:[ ()./-]{0,2}[0-9])*+")
OTHER_IP = re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){4,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])")

SPAN = "struct<kind:int,start:bigint,end:bigint>"
CONTEXT = "struct<kind:int,start:bigint,end:bigint,value:bigint,patterns:array<bigint>>"

Span = tuple[int, int, int]


def _addresses(text: str, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Each domain with the name before it, the leftmost first, without overlaps."""
    done, found = 0, domain.search(text)
    while found:
        start = found.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < found.start():
            done = found.end()
            yield start, done
            found = domain.search(text, done)
        else:
            found = domain.search(text, found.start() + 1)


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_forms(text: str) -> list[Span]:
    """Addresses and numbers in fixed forms, by kind and place."""
    spans = [(EMAIL, *place) for place in _addresses(text, DOMAIN)] if "@" in text else []
    for m in DOTTED.finditer(text):
        if m[1].count(".") == 3 and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
                                        for part in m[0].split(".")):
            spans.append((IP, *m.span()))
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _only_digits(m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((CARD, *m.span()))
    spans += [(PHONE, *m.span()) for m in INTERNATIONAL.finditer(text)
              if 8 <= len(_only_digits(m[0])) <= 15]
    return spans


def other_forms(text: str, known: Iterable[Span]) -> list[Span]:
    """What may be an identifier, apart from the known ones and what overlaps with them."""
    spans = [(EMAIL, *place) for place in _addresses(text, OTHER_DOMAIN)]
    if text.count(":") >= 4:
        spans += [(IP, *m.span()) for m in OTHER_IP.finditer(text)]
    for m in OTHER_NUMBER.finditer(text):
        if m.end() - m.start() >= 7:
            digits = len(_only_digits(m[0]))
            if 7 <= digits <= 19 and not text[m.start() - 1:m.start()].isalnum() \
                    and not text[m.end():m.end() + 1].isalnum():
                spans.append((CARD if digits > 15 else PHONE, *m.span()))
    if not spans:
        return spans
    taken, free = sorted((start, end) for _, start, end in known), []
    at = last = 0
    for span in sorted(spans, key=lambda s: s[1:]):
        while at < len(taken) and taken[at][1] <= span[1]:
            at += 1
        if span[1] >= last and not (at < len(taken) and taken[at][0] < span[2]):
            free.append(span)
            last = span[2]
    return free


def patterns(text: str, start: int, end: int) -> list[int]:
    """The words around a place in its line: the two before, and one on each side."""
    line = text[max(text.rfind("\n", 0, start) + 1, start - REACH):start].lower()
    before = ["^", *re.sub("[0-9]", "0", line).split()][-2:]
    if before == ["^"]:
        return []
    after = re.sub("[0-9]", "0", text[end:end + REACH].split("\n", 1)[0].lower()).split()[:1] or ["$"]
    return [xxhash.xxh3_64_intdigest("\t".join(words)) - (1 << 63)
            for words in (["before", *before], ["around", before[-1], *after])]


def _in_context(text: str, spans: Iterable[Span]) -> list[tuple]:
    """Spans as rows of :data:`CONTEXT`; ``value`` is equal for equal identifiers."""
    out = []
    for kind, start, end in spans:
        value = text[start:end].lower() if kind in (EMAIL, IP) else _only_digits(text[start:end])
        out.append((kind, start, end, xxhash.xxh3_64_intdigest(value) - (1 << 63),
                    patterns(text, start, end)))
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
    context = pa.list_(pa.struct([*span, ("value", pa.int64()), ("patterns", pa.list_(pa.int64()))]))
    for batch in text_slices(batches):
        known, others = [], []
        for text in batch["text"].to_pylist():
            fixed = fixed_forms(text or "")
            known.append(_in_context(text, fixed) if fixed else [])
            free = other_forms(text or "", fixed)
            others.append(_in_context(text, free) if free else [])
        names = [f.name for f in context.value_type]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"],
             *[pa.array([[dict(zip(names, s)) for s in spans] for spans in column], context)
               for column in (known, others)]], names=["row", "doc_id", "known", "others"])


def _edges(scanned: DataFrame, column: str) -> DataFrame:
    one = scanned.select(F.explode(column).alias("s")).select(
        F.explode("s.patterns").alias("pattern"), "s.value", "s.kind")
    return one.withColumn("known", F.lit(column == "known"))


def trusted_patterns(scanned: DataFrame, rounds: int = ROUNDS, min_known: int = MIN_KNOWN,
                     min_share: float = MIN_SHARE) -> DataFrame:
    """``pattern, kind``: what nearly always surrounds data of one kind."""
    edges = stored(_edges(scanned, "known").unionByName(_edges(scanned, "others"))
                   .groupBy("pattern", "value", "kind").agg(F.max("known").alias("known")),
                   "pattern-edges")
    trusted = None
    for number in range(rounds):
        by_kind = edges.groupBy("pattern", "kind").agg(F.count_if("known").alias("known"),
                                                       F.count("known").alias("n"))
        trusted = stored(by_kind.groupBy("pattern").agg(
            F.max(F.struct("known", "kind")).alias("best"), F.sum("n").alias("n"))
            .filter((F.col("best.known") >= min_known)
                    & (F.col("best.known") >= min_share * F.col("n")))
            .select("pattern", F.col("best.kind").alias("kind")), "trusted-patterns")
        if number == rounds - 1:
            break
        # Identifiers in a trusted pattern are known from now on, wherever they are.
        named = trusted.withColumnRenamed("kind", "trusted_kind")
        learned = stored(join_groups(edges.filter(~F.col("known")), named, ["pattern"], ["value"])
                         .filter(F.col("kind") == F.col("trusted_kind"))
                         .select("value", "kind", F.lit(True).alias("learned")).distinct(),
                         "learned-identifiers")
        if learned.isEmpty():
            break
        edges = stored(join_groups(edges, learned, ["value", "kind"], ["pattern"], "left").select(
            "pattern", "value", "kind", (F.col("known") | F.col("learned").isNotNull()).alias("known")),
            "pattern-edges")
    return trusted


def personal_data(documents: DataFrame, rounds: int = ROUNDS, min_known: int = MIN_KNOWN,
                  min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id, known, found``: the personal data of each document's whole text, as spans.

    ``known`` has what is of a fixed form, and ``found`` what its context gives away. The two don't
    overlap. A span has its ``kind`` (a number in :data:`KINDS`), ``start`` and ``end`` in
    characters, the end not included. Null and empty texts have none. Repeated documents each
    have their row.
    """
    rows = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    scanned = stored(rows.mapInArrow(
        _scan, f"row long, doc_id {kind}, known array<{CONTEXT}>, others array<{CONTEXT}>"),
        "identifiers")
    trusted = trusted_patterns(scanned, rounds, min_known, min_share).withColumnRenamed("kind", "means")
    candidates = scanned.select("row", F.explode("others").alias("s")).select(
        "row", F.explode("s.patterns").alias("pattern"), "s.kind", "s.start", "s.end")
    found = join_groups(candidates, trusted, ["pattern"], ["row", "start"]) \
        .filter(F.col("kind") == F.col("means")) \
        .groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("found"))
    plain = F.transform("known", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                    s["end"].alias("end")))
    return scanned.select("row", "doc_id", plain.alias("known")).join(found, "row", "left").select(
        "doc_id", "known", F.coalesce("found", F.array().cast(f"array<{SPAN}>")).alias("found"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and place and with commas between."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark, root: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = personal_data(spark.read.parquet(table_path(root, "documents")))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size("known") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("known")), 256).alias("base_sha256"),
                        span_text(F.concat("known", "found")).alias("spans"))
