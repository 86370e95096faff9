"""Licence notices in documents, found by MinHash and proven by their shingles.

Known notices are templates of five-word shingles; one of fewer words is a single shingle of
its own length. Documents are read in overlapping windows
about as long as the templates of one size. Each window has a number of MinHash values, each
a band of its own; a template is retrieved where any band agrees. So many bands are used that
a window holding a template's text, even with a fifth of its shingles changed, agrees in at
least one with a probability above ``SURE``. Every retrieved place is then checked exactly:
the share of the template's shingles that stand there must be ``CONTAINED`` or more. Notices
of related licences differ in a word or two, so each place counts only for the licence of
which it holds the greatest share.

Words are runs of letters and digits in any case; punctuation between them does not count.
"""

from __future__ import annotations

from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caudal.llm.text import buffer_of, prepare_texts, slices

WORDS, CONTAINED, SURE = 5, 0.8, 0.9999

# Usual notices by which a text or program is put under a licence.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction"],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    **{f"{short}-{version}": [
        f"This work is licensed under the GNU {long} Public License, version {number}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {long}"
        f" Public License as published by the Free Software Foundation, either version {number} of the License",
        f"under the terms of the GNU {long} Public License version {number} as published by the Free Software Foundation",
        f"under the GNU {long} Public License, version {number}"]
       for short, long, version, number in (
           ("GPL", "General", "3.0", "3"), ("GPL", "General", "2.0", "2"), ("GPL", "General", "1.0", "1"),
           ("LGPL", "Lesser General", "3.0", "3"), ("LGPL", "Lesser General", "2.1", "2.1"),
           ("LGPL", "Library General", "2.0", "2"), ("AGPL", "Affero General", "3.0", "3"))},
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "subject to the terms of the Mozilla Public License, v. 2.0", "under the Mozilla Public License, Version 2.0", "under the MPL 2.0"],
    "EPL-2.0": ["under the terms of the Eclipse Public License 2.0", "under the Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC0-1.0": [
        "has waived all copyright and related or neighboring rights to",
        "CC0 1.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "under the Unlicense"],
    "All rights reserved": ["All rights reserved."],
}
for _short, _long in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                      "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                      "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _kind in (("4.0", "International"), ("3.0", "Unported")):
        NOTICES[f"CC-{_short}-{_version}"] = [
            f"This work is licensed under a Creative Commons {_long} {_version} {_kind} License.",
            f"Licensed under CC {_short} {_version}."]

_WORD = np.zeros(256, np.uint8)
for _b in (*b"0123456789", *b"abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)):
    _WORD[_b] = _b
_WORD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_BASE, _MIX, _END = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFFF)


class Words(NamedTuple):
    """Hash, first and last byte, and text number of every word."""

    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    doc: np.ndarray


class Shingles(NamedTuple):
    """Hash, number of the first word, and text number of every run of some words."""

    hashes: np.ndarray
    first: np.ndarray
    doc: np.ndarray


class Template(NamedTuple):
    name: str
    hashes: np.ndarray
    order: np.ndarray  # place of each in the notice


class Size(NamedTuple):
    """Templates of like length, and the windows in which they are looked for."""

    templates: list[Template]
    words: int  # in a shingle
    stride: int  # shingles between the starts of two windows
    strides: int  # length of a window
    least: np.ndarray  # MinHash value by band and template
    ends: np.ndarray  # by band, whether a value that ends in these bits is among them


def words_of(texts: pa.Array) -> Words:
    """``begins`` and ``ends`` count from the first byte of the first text."""
    data, starts = buffer_of(texts)
    n = len(starts) - 1
    stops = starts[1:] + np.arange(n)
    spread = np.zeros(len(data) + n, np.uint8)  # with a gap after each text
    of_text = np.ones(len(spread), bool)
    of_text[stops] = False
    spread[of_text] = _WORD[data]
    edges = np.diff((spread > 0).astype(np.int8), prepend=0)
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(begins):
        return Words(np.zeros(0, np.uint64), begins, begins, begins)
    powers = np.cumprod(np.full(int((ends - begins).max()) + 1, _BASE))
    place = np.arange(len(spread)) - np.repeat(np.append(0, begins), np.diff(np.concatenate([[0], begins, [len(spread)]])))
    words = np.add.reduceat(spread * powers[np.minimum(place, len(powers) - 1)], begins)
    doc = np.searchsorted(stops, begins)
    return Words(words, begins - doc, ends - doc, doc)


def shingles_of(words: Words, size: int = WORDS) -> Shingles:
    """Every run of ``size`` words within one text."""
    last = np.arange(size - 1, len(words.hashes))
    code = np.zeros(len(last), np.uint64)
    for k in range(size):
        code = (code ^ words.hashes[k:k + len(last)]) * _MIX
        code ^= code >> np.uint64(29)
    whole = words.doc[last] == words.doc[last - size + 1]
    return Shingles(code[whole], last[whole] - size + 1, words.doc[last[whole]])


def sizes_of(notices: dict[str, list[str]]) -> list[Size]:
    by_length: dict[tuple[int, int], list[Template]] = {}
    for name, texts in notices.items():
        for text in texts:
            words = words_of(pa.array([text]))
            if not len(words.hashes):
                raise ValueError(f"a notice of {name} has no words")
            size = min(WORDS, len(words.hashes))
            hashes, order = np.unique(shingles_of(words, size).hashes, return_index=True)
            by_length.setdefault((size, 1 << (len(hashes) - 1).bit_length()), []).append(Template(name, hashes, order))
    found = []
    for (size, longest), templates in by_length.items():
        stride = max(1, longest // 4)
        strides = ceil((longest + stride - 1) / stride)
        there = [(ceil(CONTAINED * len(t.hashes)), len(t.hashes)) for t in templates]
        alike = min(m / (stride * strides + n - m) for m, n in there)
        bands = 1 if alike >= 1 else ceil(log(1 - SURE) / log(1 - alike))
        least = np.array([[_values(t.hashes, band).min() for t in templates] for band in range(bands)])
        ends = np.zeros((bands, int(_END) + 1), bool)
        ends[np.arange(bands)[:, None], (least & _END).astype(int)] = True
        found.append(Size(templates, size, stride, strides, least, ends))
    return found


def _values(hashes: np.ndarray, band: int) -> np.ndarray:
    mixed = (hashes ^ np.uint64(0xD6E8FEB86659FD93 * (band + 1) & 0xFFFFFFFFFFFFFFFF)) * _MIX
    return mixed ^ (mixed >> np.uint64(32))


def _retrieved(hashes: np.ndarray, size: Size) -> set[tuple[int, int]]:
    """(template, first shingle) of every window that agrees with a template in some band."""
    found = set()
    padded = np.append(hashes, np.repeat(hashes[-1:], -len(hashes) % size.stride))
    for band, wanted in enumerate(size.least):
        least = _values(padded, band).reshape(-1, size.stride).min(1)
        window = least.copy()
        for k in range(1, min(size.strides, len(least))):
            np.minimum(window[:-k], least[k:], out=window[:-k])
        maybe = np.flatnonzero(size.ends[band][(window & _END).astype(np.int64)])
        at, t = np.nonzero(window[maybe, None] == wanted)
        found.update(zip(t.tolist(), (maybe[at] * size.stride).tolist(), strict=True))
    return found


class Place(NamedTuple):
    """Where a text holds enough of a notice."""

    share: float
    template: Template
    words: int  # in a shingle
    at: np.ndarray  # the shingles that stand there
    scattered: bool  # no copy of the notice in its order holds enough alone


def _copies(at: np.ndarray, hashes: np.ndarray, template: Template) -> tuple[list[np.ndarray], bool]:
    """The shingles ``at`` by copy of the notice: another begins where its order starts again.
    If no copy alone holds enough, as when sentences are exchanged, all are one, scattered."""
    order = template.order[np.searchsorted(template.hashes, hashes[at])]
    parts = np.split(at, np.flatnonzero(np.diff(order) <= 0) + 1)
    whole = [p for p in parts if len(p) >= CONTAINED * len(template.hashes)]
    return whole or [at], not whole


def _places(all_: Shingles, size: Size) -> list[Place]:
    length = size.stride * size.strides
    found = {}
    for t, first in sorted(_retrieved(all_.hashes, size)) if len(all_.hashes) else ():
        template = size.templates[t]
        near = slice(max(0, first - length), first + 2 * length)
        here = near.start + np.flatnonzero(np.isin(all_.hashes[near], template.hashes))
        for doc in np.unique(all_.doc[here]).tolist():
            copies, scattered = _copies(here[all_.doc[here] == doc], all_.hashes, template)
            for at in copies:
                share = len(np.unique(all_.hashes[at])) / len(template.hashes)
                if share >= CONTAINED:
                    found[t, int(at[0]), int(at[-1])] = Place(share, template, size.words, at, scattered)
    return list(found.values())


def notices_in(texts: pa.Array, sizes: list[Size]) -> dict[tuple[int, str], tuple[float, int, int]]:
    """By text number and licence: greatest share of a notice that stands in one place, and
    the first and last byte of that place.

    Words that stand for one notice stand for no other: the greatest share goes first, and of
    equal ones the longest notice. Scattered notices come after whole ones, and those of fewer
    than five words last."""
    words = words_of(texts)
    runs = {n: shingles_of(words, n) for n in {size.words for size in sizes}}
    places = [place for size in sizes for place in _places(runs[size.words], size)]
    taken = np.zeros(len(words.hashes), bool)
    found: dict[tuple[int, str], tuple[float, int, int]] = {}
    for _, template, n, at, _ in sorted(places, key=lambda p: (-p.words, p.scattered, -p.share, -len(p.at))):
        all_ = runs[n]
        free = at[~(taken[all_.first[at]] | taken[all_.first[at] + n - 1])]
        share = len(np.unique(all_.hashes[free])) / len(template.hashes)
        if share < CONTAINED:
            continue
        first = all_.first[free]
        taken[(first[:, None] + np.arange(n)).ravel()] = True
        key = int(all_.doc[free[0]]), template.name
        if share > found.get(key, (0,))[0]:
            found[key] = (share, int(words.begins[first[0]]), int(words.ends[first[-1] + n - 1]))
    return found


def license_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row for each document and licence whose notice it holds: ``id_col``, ``license``,
    ``contained`` (share of the notice's shingles) and ``matched``, the text found.

    Null and empty texts hold none. Repeated rows each give their own results. An empty
    table gives an empty result; other columns are ignored."""
    prepare_texts(docs.sparkSession)
    sizes = sizes_of(notices)
    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for part in slices(batch, text_col):
                data, _ = buffer_of(part.column(text_col))
                found = notices_in(part.column(text_col), sizes)
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col).take(pa.array([doc for doc, _ in found], pa.int64())), pa.array([name for _, name in found], pa.string()),
                     pa.array([v[0] for v in found.values()], pa.float64()),
                     pa.array([data[a:b].tobytes().decode(errors="replace") for _, a, b in found.values()], pa.string())],
                    [id_col, "license", "contained", "matched"])

    return rows.mapInArrow(run, f"`{id_col}` {kind}, license string, contained double, matched string")
