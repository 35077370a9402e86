"""Fingerprints that follow the edits between texts, by order-sensitive min-hashing.

Word k-mers are numbered by occurrence, so repeats count, and hashed onto a ring. Each of
``SLOTS`` points of the ring picks the next two k-mers, puts them back into text order and
hashes the pair. Two texts agree in a slot if they share both k-mers in the same order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .arrays import let, running

#: Points on the ring; a power of two.
SLOTS = 64
#: A run of letters and marks, cut after 16; of scripts written without spaces, each sign.
TOKEN = r"[⺀-퟿]|[^\s⺀-퟿]{1,16}"

# A k-mer is one number: 32 bits of its hash, then 31 bits of its place, enough for any text.
_PLACE_BITS, _HASH_BITS = 31, 32
_SLOT_SHIFT = _PLACE_BITS + _HASH_BITS - (SLOTS.bit_length() - 1)


def _coded(hashed: Column, place: Column) -> Column:
    return F.shiftleft(hashed.bitwiseAND((1 << _HASH_BITS) - 1), _PLACE_BITS).bitwiseOR(place)


def _hash(kmer: Column) -> Column:
    return F.shiftright(kmer, _PLACE_BITS)


def _place(kmer: Column) -> Column:
    return kmer.bitwiseAND((1 << _PLACE_BITS) - 1)


def _slot(kmer: Column) -> Column:
    return F.shiftright(kmer, _SLOT_SHIFT).cast("int")


def _numbered(kmers: Column) -> Column:
    """Sorted k-mers in which the second and later occurrences have hashes of their own."""
    repeats = F.filter(kmers, lambda x, i: (i > 0) & (_hash(F.get(kmers, i - 1)) == _hash(x)))
    firsts = F.filter(kmers, lambda x, i: (i == 0) | (_hash(F.get(kmers, i - 1)) != _hash(x)))

    def renamed(again: Column) -> Column:
        starts = F.transform(again, lambda x, i: F.when((i > 0) & (_hash(F.get(again, i - 1)) == _hash(x)), 0).otherwise(i))
        return let(running(starts, F.greatest), lambda start: F.transform(
            again, lambda x, i: _coded(F.xxhash64(_hash(x), i - start[i]), _place(x))))

    return let(repeats, lambda again: F.when(F.size(again) == 0, kmers).otherwise(F.sort_array(F.concat(firsts, renamed(again)))))


def _slots(kmers: Column) -> Column:
    """One hash per point of the ring, from the sorted k-mers."""
    count = F.size(kmers)

    def pair(i: Column) -> Column:
        one, two = kmers[i], kmers[(i + 1) % count]
        in_order = _place(one) <= _place(two)
        return F.pmod(F.xxhash64(F.when(in_order, _hash(one)).otherwise(_hash(two)), F.when(in_order, _hash(two)).otherwise(_hash(one))),
                      F.lit(1 << 16)).cast("int")

    first_of_slot = F.filter(F.transform(kmers, lambda x, i: F.when((i == 0) | (_slot(F.get(kmers, i - 1)) != _slot(x)), i)), F.isnotnull)

    def filled(firsts: Column) -> Column:
        # A point without k-mers up to the next one takes the next pair; after the last comes the first.
        each = F.transform(firsts, lambda i, n: F.array_repeat(
            pair(i), _slot(kmers[i]) - F.when(n > 0, _slot(kmers[F.get(firsts, n - 1)])).otherwise(-1)))
        rest = F.array_repeat(pair(firsts[0]), SLOTS - 1 - _slot(F.element_at(kmers, -1)))
        return F.concat(F.flatten(each), rest)

    return let(first_of_slot, filled)


def order_minhash(text: Column, k: int = 3) -> Column:
    """The fingerprint of a text as ``SLOTS`` numbers below 65,536.

    Depends on the text alone, so equal texts have equal fingerprints. Null, empty and blank
    texts have an empty one. Texts of fewer than ``k`` words still have k-mers, which end with
    the text. White space counts only as the end of a word."""

    def kmers(words: Column) -> Column:
        return F.transform(words, lambda w, i: _coded(F.xxhash64(w, *[F.get(words, i + n) for n in range(1, k)]), i))

    def signed(words: Column) -> Column:
        return let(F.sort_array(kmers(words)), lambda found: let(_numbered(found), _slots))

    none = F.array().cast("array<int>")
    return let(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0)),
               lambda words: F.when(F.size(words) > 0, signed(words)).otherwise(none))


def likeness(one: Column, two: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1. The share of equal slots estimates the
    square of the share of k-mers that both texts have, in the same order; this is its root.
    Two empty fingerprints are alike, an empty one and another are not."""
    same = F.size(F.filter(F.arrays_zip(one.alias("a"), two.alias("b")), lambda x: x["a"] == x["b"]))
    return F.when(F.size(one) == 0, (F.size(two) == 0).cast("double")).otherwise(F.sqrt(same / SLOTS))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, four for each slot."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 4, "0")), "")
