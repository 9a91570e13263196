"""Document fingerprints by one-permutation MinHash.

The hashes of a text's word shingles fall into ``BINS`` bins by their upper bits, and every bin
keeps its smallest hash.  So a shingle is hashed once, not once per bin.  Every bin has a random
order of all bins, the same for every text; an empty bin takes the value of the first bin in its
order that has one (optimal densification).  Of every bin only the lowest ``BITS`` bits are stored,
several bins to a number.

The share of equal bins estimates the Jaccard similarity of the shingle sets, once the chance
that different values share their lowest bits is taken off.

Everything is a column expression, so texts never leave Spark's own workers.

A text with fewer words than a shingle is one shingle; so is a NULL or empty text, and all of
these are alike.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import WORD

SHINGLE_WORDS = 5
BINS = 128
BITS = 8
_SHIFT = 64 - (BINS.bit_length() - 1)
_REST = (1 << _SHIFT) - 1
_PER_NUMBER = 64 // BITS
_LOW = (1 << BITS) - 1
#: The lowest bit of every bin in a packed number.
_ONES = sum(1 << BITS * k for k in range(_PER_NUMBER))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _upto(n: int) -> Column:
    return F.array(*map(F.lit, range(n)))


def shingle_hashes(text: Column, words_in_shingle: int = SHINGLE_WORDS) -> Column:
    """One hash per run of words in a text."""
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    return _let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - words_in_shingle, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words_in_shingle)])))


def _smallest_per_bin(hashes: Column) -> Column:
    """The smallest hash of each bin, in order; an empty bin has the largest number that belongs to it."""
    ends = F.array(*[F.lit((b << _SHIFT) | _REST) for b in range(-BINS // 2, BINS // 2)])
    return _let(F.sort_array(F.concat(hashes, ends)), lambda all_: F.filter(
        all_, lambda x, i: (i == 0) | (F.shiftright(x, _SHIFT) != F.shiftright(F.get(all_, i - 1), _SHIFT))))


def _is_empty(x: Column) -> Column:
    return x.bitwiseAND(F.lit(_REST)) == _REST


def _densified(bins: Column) -> Column:
    def first_filled(own: Column, filled: Column, i: Column) -> Column:
        place = F.array_min(F.transform(filled, lambda j: F.xxhash64(i, j).bitwiseAND(F.lit(-BINS)).bitwiseOR(j)))
        return F.get(own, place.bitwiseAND(F.lit(BINS - 1)).cast("int"))

    return _let(bins, lambda own: _let(
        F.filter(_upto(BINS), lambda j: ~_is_empty(F.get(own, j))),
        lambda filled: F.transform(own, lambda x, i: F.when(_is_empty(x), first_filled(own, filled, i)).otherwise(x))))


def fingerprint(text: Column, words_in_shingle: int = SHINGLE_WORDS) -> Column:
    """A text's fingerprint as an array of packed numbers."""
    bins = _densified(_smallest_per_bin(shingle_hashes(text, words_in_shingle)))
    return _let(bins, lambda all_: F.transform(_upto(BINS // _PER_NUMBER), lambda n: F.aggregate(
        _upto(_PER_NUMBER), F.lit(0).cast("long"),
        lambda packed, k: F.shiftleft(packed, BITS).bitwiseOR(F.get(all_, n * _PER_NUMBER + k).bitwiseAND(F.lit(_LOW))))))


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.lower(F.array_join(F.transform(prints, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprints' texts, from 0 to 1."""
    def different(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for k in range(BITS.bit_length() - 1):  # gathers all bits of a bin in its lowest
            bits = bits.bitwiseOR(F.shiftright(bits, 1 << k))
        return F.bit_count(bits.bitwiseAND(F.lit(_ONES)))

    unequal = F.aggregate(F.zip_with(a, b, different), F.lit(0), lambda n, x: n + x)
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (1 - unequal / BINS - chance) / (1 - chance))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id and ``fingerprint`` in hexadecimal digits."""
    return docs.select(id_col, as_text(fingerprint(F.col(text_col))).alias("fingerprint"))
