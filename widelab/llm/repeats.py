"""Removal of long byte strings that an earlier document holds, by merged Burrows-Wheeler transforms.

Every string of 50 bytes has an anchor: the least hash of the 20-byte grams in
it.  Consecutive strings with the same anchor form one short piece of text, and
equal strings always meet under their anchor, so the corpus falls into
independent buckets.  Anchors that occur once in the corpus can't be part of a
repeat; a bitmap of fixed size tells which occur again.  Within a bucket, equal
pieces are settled by their first document.  What is left goes to shards whose
transforms are merged, and the blocks of suffixes that agree in 50 bytes give the
repeats (see ``bwt``).

An anchor in a common phrase would gather a different piece from every document
that has the phrase.  The strings of such crowded anchors are dealt out one by
one, by their whole content, so that only equal strings meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from widelab.llm.bwt import repeated_prefixes

REPEAT_BYTES = 50
_GRAM = 20
#: Texts are read in blocks of about so many bytes, and shards hold so many.
_BLOCK, _SHARD = 1 << 21, 1 << 18
#: Bytes of text per bucket; the bitmap has 2^28 bits (32 MB) at any corpus size.
_BUCKET_BYTES, _BITS = 1 << 21, 28
_LONGEST = 64
#: Anchors with more pieces are crowded: their strings are dealt out singly, from so many pieces at a time.
_CROWDED, _AT_ONCE = 1 << 14, 1 << 12
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Text in blocks: bytes, and the row, place in the text and start in the block of each part of a text.

    Long texts are cut with ``length - 1`` bytes of overlap, so that every string is whole in one part.
    """
    texts, rows, places, starts, size = [], [], [], [], 0

    def flush():
        return (np.frombuffer(b"".join(texts), np.uint8), np.array(rows), np.array(places), np.array([*starts, size]))

    for row, text in enumerate(batch.column(2)):
        data = text.as_buffer() if text.is_valid else b""
        for at in range(0, max(len(data) - length + 1, 0), _BLOCK):
            part = memoryview(data)[at:at + _BLOCK + length - 1]
            texts.append(part), rows.append(row), places.append(at), starts.append(size)
            size += len(part)
            if size >= _BLOCK:
                yield flush()
                texts, rows, places, starts, size = [], [], [], [], 0
    if texts:
        yield flush()


def _pieces(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and number of strings of each piece: strings in a row, within one part, with one anchor."""
    wide = np.concatenate([data, np.zeros(_GRAM, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):  # eight bytes from each place on
        wide = wide[:-step] | (wide[step:] << np.uint64(8 * step))
    n = len(data) - _GRAM + 1
    gram = (wide[:n] * _ODD) ^ (wide[8:n + 8] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (wide[12:n + 12] * np.uint64(0x165667B19E3779F9))
    gram = (gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    gram ^= gram >> np.uint64(32)
    span, least, reach = length - _GRAM + 1, gram, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    is_start = np.ones(len(least), dtype=bool)
    is_start[1:] = least[1:] != least[:-1]
    inside = np.ones(len(least), dtype=bool)
    for end in starts[1:-1]:  # strings that would cross into the next part
        inside[max(end - length + 1, 0):end] = False
        is_start[end:end + 1] = True
    is_start[1:] |= inside[1:] != inside[:-1]
    first = np.flatnonzero(is_start)
    count = np.diff(np.append(first, len(least)))
    first, count = first[inside[first]], count[inside[first]]
    if (count > _LONGEST).any():  # long runs of a pattern: cut at fixed distances from their start
        parts = -(-count // _LONGEST)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first, count = np.repeat(first, parts) + nth * _LONGEST, np.minimum(np.repeat(count, parts) - nth * _LONGEST, _LONGEST)
    # Least hashes are small numbers; multiplied, they spread evenly over buckets and bitmap.
    anchor = least[first] * _ODD
    return anchor ^ (anchor >> np.uint64(32)), first, count


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    ends = np.cumsum(sizes)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)]


def _runs(values: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Distinct values of a sorted array, and where each begins and ends."""
    begins = np.flatnonzero(np.diff(values, prepend=-1))
    return values[begins], list(zip(begins.tolist(), [*begins[1:].tolist(), len(values)]))


def _piece_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit hash of each piece's bytes; the anchor, hashed apart, guards it further."""
    sums = np.zeros(len(starts), dtype=np.uint64)
    left = np.arange(len(starts))
    for at in range(0, int(sizes.max(initial=0))):
        if at and at % 16 == 0:
            left = left[sizes[left] > at]
        here = left if at % 16 == 0 else left[sizes[left] > at]
        sums[here] = (sums[here] ^ data[starts[here] + at]) * np.uint64(0x100000001B3)
    return sums ^ (sizes.astype(np.uint64) * _ODD)


def _first_holders(anchor: np.ndarray, piece: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by anchor, piece and document; the group of each entry in that order; the first document of each group."""
    order = np.lexsort((doc, piece, anchor))
    a, p = anchor[order], piece[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (a[1:] != a[:-1]) | (p[1:] != p[:-1])
    return order, np.cumsum(new) - 1, doc[order][new]


def _behind_bucket(anchor: np.ndarray, buckets_log2: int) -> np.ndarray:
    """32 bits behind the bucket number tell its anchors apart well enough: a clash only costs work."""
    return ((anchor << np.uint64(buckets_log2)) >> np.uint64(32)).astype("<u4")


def _repeated_anchors(texts: DataFrame, length: int, buckets_log2: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmap of the anchors that occur more than once in the corpus, and the leading bits of the crowded ones."""
    low_bits = _BITS - buckets_log2

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, _, _, starts in _blocks(batch, length):
                anchors, times = np.unique(_pieces(data, starts, length)[0], return_counts=True)
                often = times > 2  # these few travel with their further times
                more = np.stack([_behind_bucket(anchors[often], buckets_log2), (times[often] - 2).astype("<u4")], axis=1)
                more_bucket = (anchors[often] >> np.uint64(64 - buckets_log2)).astype(np.int64)
                anchors = np.repeat(anchors, np.minimum(times, 2))
                bucket = (anchors >> np.uint64(64 - buckets_log2)).astype(np.int64)
                rest = _behind_bucket(anchors, buckets_log2)
                used, cuts = _runs(bucket)
                more_cuts = zip(np.searchsorted(more_bucket, used), np.searchsorted(more_bucket, used, side="right"))
                yield pa.RecordBatch.from_arrays([
                    pa.array(used, pa.int32()), pa.array([rest[a:b].tobytes() for a, b in cuts], pa.binary()),
                    pa.array([more[a:b].tobytes() for a, b in more_cuts], pa.binary())], ["bucket", "anchors", "more"])

    def mark(table: pa.Table) -> pa.Table:
        rest, times = np.unique(np.frombuffer(b"".join(table["anchors"].to_pylist()), "<u4"), return_counts=True)
        bits = np.zeros(1 << low_bits, dtype=bool)
        bits[rest[times > 1] >> (32 - low_bits)] = True
        more = np.frombuffer(b"".join(table["more"].to_pylist()), "<u4").reshape(-1, 2)
        np.add.at(times, np.searchsorted(rest, more[:, 0]), more[:, 1].astype(times.dtype))
        return pa.table({"bucket": table["bucket"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
                         "crowded": pa.array([rest[times > _CROWDED].tobytes()], pa.binary())})

    slices = (texts.mapInArrow(collect, "bucket int, anchors binary, more binary").groupBy("bucket")
              .applyInArrow(mark, "bucket int, bits binary, crowded binary").collect())  # 2^28 bits in all
    bitmap, crowded = np.zeros(1 << (_BITS - 3), dtype=np.uint8), [np.zeros(0, dtype=np.uint64)]
    for row in slices:
        size = 1 << (low_bits - 3)
        bitmap[row["bucket"] * size:(row["bucket"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
        crowded.append(np.frombuffer(row["crowded"], "<u4") + np.uint64(row["bucket"] << 32))
    return bitmap, np.concatenate(crowded)


_ENTRIES = [("anchor", "<u4"), ("doc", "<i8"), ("text_hash", "<i8"), ("place", "<i8"), ("count", "u1")]
_SPANS = "doc long, text_hash long, place long, size long"


def _spans(doc, text_hash, place, size) -> pa.Table:
    return pa.table({"doc": pa.array(doc, pa.int64()), "text_hash": pa.array(text_hash, pa.int64()),
                     "place": pa.array(place, pa.int64()), "size": pa.array(size, pa.int64())})


def _in_a_row(doc: np.ndarray, text_hash: np.ndarray, place: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same spans, with those that touch or overlap made one."""
    by = np.lexsort((place, text_hash, doc))
    doc, text_hash, place, end = doc[by], text_hash[by], place[by], place[by] + size[by]
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (np.diff(doc) != 0) | (np.diff(text_hash) != 0) | (place[1:] > end[:-1])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(doc) - 1) if len(doc) else np.zeros(0, dtype=np.int64)
    return doc[new], text_hash[new], place[new], end[last] - place[new]


def _later_strings(strings: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each string, the entries that a smaller document holds too, and the others."""
    number = np.unique(strings, return_inverse=True)[1]
    order, group, holder = _first_holders(number, np.zeros(len(number), dtype=np.int8), doc)
    later = doc[order] > holder[group]
    return number, order[later], order[~later]


def _single_strings(data: np.ndarray, first: np.ndarray, count: np.ndarray, doc: np.ndarray, text_hash: np.ndarray,
                    place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings of some pieces with their spans, each string once for a text, and the spans settled among them.

    A string that its text holds several times gets a negative size: its span
    stands for all its places in the text.
    """
    piece, offset = np.repeat(np.arange(len(first)), count), _gather(np.arange(_LONGEST), np.zeros_like(count), count)
    strings = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, length)[first[piece] + offset])
    strings = strings.view(f"S{length}").ravel()
    spans = np.stack([doc[piece], text_hash[piece], place[piece] + offset, np.full(len(piece), length)])
    number, gone, left = _later_strings(strings, spans[0])
    order, group, _ = _first_holders(number[left], spans[1, left], spans[2, left])
    lead = left[order[np.flatnonzero(np.diff(group, prepend=-1))]]
    spans[3, lead[np.bincount(group) > 1]] = -length
    return strings[lead], spans[:, lead], np.stack(_in_a_row(*spans[:, gone]))


def _settle(table: pa.Table, length: int) -> pa.Table:
    """Spans to remove, from all pieces of one bucket."""
    columns = {name: np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in _ENTRIES}
    data = np.frombuffer(b"".join(table["bytes"].to_pylist()), np.uint8)
    anchor, doc, count = columns["anchor"], columns["doc"], columns["count"].astype(np.int64)
    sizes = count + length - 1
    starts = np.cumsum(sizes) - sizes
    order, group, holder = _first_holders(anchor, _piece_hashes(data, starts, sizes), doc)
    later = doc[order] > holder[group]
    out = [(order[later], np.zeros(later.sum(), dtype=np.int64), sizes[order[later]])]
    # Different pieces under one anchor may share strings; one copy of each, by its first document, is compared.
    lead = order[np.flatnonzero(np.diff(group, prepend=-1))]
    shared = np.zeros(len(lead), dtype=bool)
    shared[1:] = anchor[lead[1:]] == anchor[lead[:-1]]
    shared[:-1] |= shared[1:].copy()
    chosen = np.flatnonzero(shared)
    if len(chosen):
        texts, ends = lead[chosen], np.cumsum(sizes[lead[chosen]] + 1)
        symbols = np.zeros(ends[-1], dtype=np.uint16)
        at = _gather(np.arange(len(data)), starts[texts], sizes[texts])
        symbols[np.arange(len(at)) + np.repeat(np.arange(len(texts)), sizes[texts])] = data[at].astype(np.uint16) + 1
        positions, block = repeated_prefixes(symbols, length, _SHARD)
        text = np.searchsorted(ends, positions, side="right")
        offset = positions - (ends[text] - sizes[texts[text]] - 1)
        whole = offset < count[texts[text]]
        text, offset, block = text[whole], offset[whole], block[whole]
        cuts = np.flatnonzero(np.diff(block, prepend=-1))
        least = np.minimum.reduceat(doc[texts[text]], cuts)
        hit = doc[texts[text]] > np.repeat(least, np.diff(np.append(cuts, len(block))))
        # The same piece elsewhere in the same document loses the same strings.
        hit_group, hit_offset = chosen[text[hit]], offset[hit]
        same = np.flatnonzero(~later)
        first, last = np.searchsorted(group[same], hit_group), np.searchsorted(group[same], hit_group, side="right")
        times = last - first
        entries = order[same[_gather(np.arange(len(same)), first, times)]]
        out.append((entries, np.repeat(hit_offset, times), np.full(len(entries), length)))
    entry, offset, size = (np.concatenate(x) for x in zip(*out))
    return _spans(*_in_a_row(doc[entry], columns["text_hash"][entry], columns["place"][entry] + offset, size))


def repeated_spans(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = REPEAT_BYTES) -> DataFrame:
    """Spans (doc, text_hash, place, size), maybe overlapping, of strings that a smaller key's text holds too.

    A negative size stands for every place in the text of the string of that size.
    """
    texts = documents.where(F.col(key).isNotNull() & (F.octet_length(text) >= length)).select(
        F.col(key).cast("long").alias("doc"), F.xxhash64(text).alias("text_hash"), F.col(text).cast("binary").alias("text"))
    total = documents.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    buckets_log2 = max(4, min(24, (total // _BUCKET_BYTES).bit_length()))
    anchors = documents.sparkSession.sparkContext.broadcast(_repeated_anchors(texts, length, buckets_log2))

    def spread(bucket: np.ndarray, spans: np.ndarray, strings: np.ndarray) -> pa.RecordBatch:
        """Spans, with their strings if they have any, as pieces of no anchor's bucket."""
        by = np.argsort(bucket, kind="stable")
        used, cuts = _runs(bucket[by])
        packed = pa.array([spans[:, by[a:b]].astype("<i8").tobytes() for a, b in cuts], pa.binary())
        empty = pa.array([b""] * len(cuts), pa.binary())
        held = pa.array([strings[by[a:b]].tobytes() for a, b in cuts], pa.binary()) if len(strings) else empty
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), packed, *[empty] * 4, held], names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, crowded = anchors.value
        for batch in batches:
            docs, hashes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for data, rows, places, starts in _blocks(batch, length):
                anchor, first, count = _pieces(data, starts, length)
                slot = anchor >> np.uint64(64 - _BITS)
                again = (bitmap[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8)) & 1 == 1
                anchor, first, count = anchor[again], first[again], count[again]
                part = np.searchsorted(starts, first, side="right") - 1
                doc, text_hash, place = docs[rows[part]], hashes[rows[part]], places[part] + first - starts[part]
                sizes = count + length - 1
                order, group, holder = _first_holders(anchor, _piece_hashes(data, first, sizes), doc)
                later = doc[order] > holder[group]  # settled here, so a piece of any number of copies travels once a block
                gone, kept = order[later], order[~later]
                settled = [np.stack([doc[gone], text_hash[gone], place[gone], sizes[gone]])]
                single = np.isin(anchor[kept] >> np.uint64(32 - buckets_log2), crowded)
                crowd, kept = kept[single], kept[~single]
                bucket = (anchor[kept] >> np.uint64(64 - buckets_log2)).astype(np.int64)
                used, cuts = _runs(bucket)
                values = {"anchor": _behind_bucket(anchor, buckets_log2), "doc": doc, "text_hash": text_hash, "place": place, "count": count}
                out = [pa.array(used, pa.int32())]
                for name, kind in _ENTRIES:
                    column = values[name][kept].astype(kind)
                    out.append(pa.array([column[a:b].tobytes() for a, b in cuts], pa.binary()))
                out.append(pa.array([_gather(data, first[kept[a:b]], sizes[kept[a:b]]).tobytes() for a, b in cuts], pa.binary()))
                yield pa.RecordBatch.from_arrays(out, names)
                for at in range(0, len(crowd), _AT_ONCE):
                    some = crowd[at:at + _AT_ONCE]
                    strings, spans, found = _single_strings(data, first[some], count[some], doc[some], text_hash[some], place[some], length)
                    settled.append(found)
                    texts_of = np.frombuffer(strings.tobytes(), np.uint8)
                    hashes_of = _piece_hashes(texts_of, np.arange(len(strings)) * length, np.full(len(strings), length)) * _ODD
                    yield spread((hashes_of >> np.uint64(64 - buckets_log2)).astype(np.int64) + groups, spans, strings)
                spans = np.concatenate(settled, axis=1)
                if spans.size:  # a block's settled spans stay together
                    yield spread(np.full(spans.shape[1], 2 * groups + int(spans[1, 0]) % groups), spans, np.zeros(0, dtype="S1"))

    groups = 1 << buckets_log2  # of pieces by anchor, then of single strings, then of settled spans
    names = ["bucket", *[name for name, _ in _ENTRIES], "bytes"]
    schema = "bucket int, " + ", ".join(f"{name} binary" for name in names[1:])

    def settle(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        if bucket < groups:
            return _settle(table, length)
        spans = np.concatenate([np.frombuffer(x, "<i8").reshape(4, -1) for x in table["anchor"].to_pylist()], axis=1)
        if bucket < 2 * groups:
            strings = np.frombuffer(b"".join(table["bytes"].to_pylist()), f"S{length}")
            spans = spans[:, _later_strings(strings, spans[0])[1]]
        return _spans(*spans)

    return texts.mapInArrow(deal, schema).groupBy("bucket").applyInArrow(settle, _SPANS)


def _all_places(body: bytes, place: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans with those of negative size replaced by one for every place of their string."""
    places, sizes = [place[size > 0]], [size[size > 0]]
    for string in {body[at:at - n] for at, n in zip(place[size < 0].tolist(), size[size < 0].tolist())}:
        found, at = [], body.find(string)
        while at >= 0:
            found.append(at)
            at = body.find(string, at + 1)
        places.append(np.array(found)), sizes.append(np.full(len(found), len(string)))
    return np.concatenate(places), np.concatenate(sizes)


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = REPEAT_BYTES) -> DataFrame:
    """Per document ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed).

    Null texts count as empty.  A null key is no smaller and no greater than
    any other, so such texts stay whole, as do repeats within one key.
    """
    # Few spans of a document come from one task, so they are shuffled as they are and listed behind the shuffle.
    spans = repeated_spans(documents, key, text, length).repartition("doc", "text_hash").groupBy("doc", "text_hash").agg(
        F.collect_list("place").alias("places"), F.collect_list("size").alias("sizes"))
    rows = documents.select(F.col(key), F.col(text).cast("binary").alias("body"), F.xxhash64(text).alias("_hash"))
    joined = rows.join(spans, (F.col(key) == F.col("doc")) & (F.col("_hash") == F.col("text_hash")), "left")

    @F.pandas_udf("kept binary, n_bytes long, n_removed long, n_spans long")
    def cut(bodies: pd.Series, places: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        out = []
        for body, at, size in zip(bodies, places, sizes):
            body = b"" if body is None else bytes(body)
            if at is None:
                out.append((body, len(body), 0, 0))
                continue
            at, size = _all_places(body, np.asarray(at), np.asarray(size))
            order = np.argsort(at, kind="stable")
            begin, end = at[order], np.maximum.accumulate((at + size)[order])
            new = np.append(True, begin[1:] > end[:-1])
            begin, end = begin[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
            kept = b"".join(body[a:b] for a, b in zip([0, *end], [*begin, len(body)]))
            out.append((kept, len(body), len(body) - len(kept), len(begin)))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    return joined.select(F.col(key), cut("body", "places", "sizes").alias("cut")).select(key, "cut.*")


def document_repeats(documents: DataFrame) -> DataFrame:
    """Bytes removed from every document, and a checksum of the rest."""
    return remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                            F.sha2("kept", 256).alias("kept_sha256"))
