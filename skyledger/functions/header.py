"""FITS primary-header parsing as Spark column expressions.

A FITS header is plain text: 80-character cards in 2,880-byte blocks, ended by
a card whose keyword is ``END``.  The parse below runs entirely on the JVM with
higher-order functions over the card array, so header extraction needs no
Python worker and stays inside whole-stage code generation.

Rules:

* The header is ISO-8859-1 text (pixel bytes after it may be anything), searched for ``END`` within the first ``MAX_BLOCKS`` blocks.
* Keyword = columns 1-8, trimmed.  A card has a value only when columns 9-10
  are ``'= '``.
* A quoted value runs to the next lone quote; ``''`` stands for one quote and
  trailing blanks are dropped.  Any other value ends at ``' /'`` and is
  trimmed.  A blank value is NULL.
* ``COMMENT``, ``HISTORY`` and blank keywords carry no value; for repeated
  keywords the first card wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CARD = 80
BLOCK = 2880
MAX_BLOCKS = 100
GZIP_MAGIC = bytes([0x1F, 0x8B])
COMMENTARY_KEYS = ("COMMENT", "HISTORY", "")

# Reasons a file's header cannot be read.
REASON_EMPTY = "empty"
REASON_GZIP = "gzip"
REASON_NO_END = "no_end"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def card_keyword(card: Column) -> Column:
    return F.trim(card.substr(1, 8))


def _text(content: Column, at: Column, length: int) -> Column:
    return F.decode(F.substring(content, at, F.lit(length)), "ISO-8859-1")


def end_index(content) -> Column:
    """1-based position of the END card among a file's cards, 0 when there is none.

    The search goes block by block and stops at the first hit, so pixels aren't looked at.
    """
    c, size = _c(content), F.length(_c(content))
    cards = F.sequence(F.lit(0), F.lit(BLOCK // CARD - 1))

    def search(found: Column, block: Column) -> Column:
        keywords = F.transform(cards, lambda i: F.trim(_text(c, block * BLOCK + i * CARD + 1, 8)))
        hit = F.nullif(F.array_position(keywords, "END"), F.lit(0))
        return F.when((found > 0) | (block * BLOCK >= size), found).otherwise(
            F.coalesce(hit + block * (BLOCK // CARD), F.lit(0).cast("long")))

    blocks = F.sequence(F.lit(0), F.lit(MAX_BLOCKS - 1))
    end = F.aggregate(blocks, F.lit(0).cast("long"), search)
    return F.when(end * CARD <= size, end).otherwise(0).cast("int")


def header_cards(content, end_pos) -> Column:
    """Cards before the END card as ISO-8859-1 text (empty when there is no END)."""
    cards = F.transform(F.sequence(F.lit(0), _c(end_pos) - 2),
                        lambda i: _text(_c(content), i * CARD + 1, CARD))
    return F.when(_c(end_pos) > 1, cards).otherwise(F.array().cast("array<string>"))


def card_value(card: Column) -> Column:
    """Value text of one card (may be empty), NULL when the card has no value."""
    raw = card.substr(11, CARD)
    quoted = raw.rlike(r"^\s*'")
    body = F.regexp_extract(raw, r"^\s*'((?:[^']|'')*)", 1)
    text_value = F.rtrim(F.regexp_replace(body, "''", "'"))
    plain_value = F.trim(F.substring_index(F.concat(F.lit(" "), raw), " /", 1))
    value = F.when(quoted, text_value).otherwise(plain_value)
    return F.when(card.substr(9, 2) == "= ", value)


def header_entries(cards) -> Column:
    """``array<struct<key, pos, value>>`` of keyword cards in header order,
    commentary cards left out, blank values as NULL."""
    valued = F.filter(_c(cards), lambda c: ~card_keyword(c).isin(*COMMENTARY_KEYS))
    raw = F.transform(valued, lambda c, i: F.struct(card_keyword(c).alias("key"),
                                                    i.alias("pos"),
                                                    card_value(c).alias("value")))
    return F.transform(raw, lambda x: F.struct(
        x["key"].alias("key"), x["pos"].alias("pos"),
        F.nullif(x["value"], F.lit("")).alias("value")))


def sorted_entries(entries) -> Column:
    """Entries sorted by (keyword, position)."""
    return F.array_sort(_c(entries))


def header_map_from_sorted(ordered) -> Column:
    """Keyword-to-value map from entries sorted by (keyword, position), keeping
    the first card of a repeated keyword: each entry is compared with its
    predecessor with ``zip_with``, one pass per header."""
    o = _c(ordered)
    null_entry = F.lit(None).cast("struct<key:string,pos:int,value:string>")
    previous = F.slice(F.concat(F.array(null_entry), o), 1, F.size(o))
    firsts = F.zip_with(o, previous, lambda cur, prev: F.when(
        prev.isNull() | (prev["key"] != cur["key"]), cur))
    kept = F.filter(firsts, lambda x: x.isNotNull())
    return F.map_from_entries(F.transform(kept, lambda x: F.struct(x["key"], x["value"])))


def header_map(entries) -> Column:
    """Keyword-to-value map, keeping the first card of a repeated keyword."""
    return header_map_from_sorted(sorted_entries(entries))


def unreadable_reason(content, end_pos) -> Column:
    """Why a file's header cannot be read, or NULL when it can."""
    c = _c(content)
    return (F.when(F.length(c) == 0, F.lit(REASON_EMPTY))
            .when(F.substring(c, 1, 2) == F.lit(GZIP_MAGIC), F.lit(REASON_GZIP))
            .when(_c(end_pos) == 0, F.lit(REASON_NO_END)))


def header_value(header, key: str, default: str | None = None) -> Column:
    """A card's value (NULL when blank), or ``default`` when the keyword is absent."""
    h = _c(header)
    present = F.map_contains_key(h, F.lit(key))
    fallback = F.lit(default).cast("string")
    return F.when(present, h[F.lit(key)]).otherwise(fallback)
