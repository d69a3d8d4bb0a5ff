"""Main text of web pages, by a suffix array over the pages of a host.

Scripts, styles, menus, page headers, footers, sidebars, notices, adverts, forms
and reader comments are known by their elements and class names and go. All other
blocks of the host's pages, and the texts around them, become one token stream; a
suffix array, sorted as far as ``RUN`` tokens, finds long runs that many distinct
pages repeat. Those are the site's boilerplate and are removed, and the unique runs stay.

Articles have copies and quote each other, so where a page marks its article, a
repeated run is checked further: only a block of its own goes, and only if many
different articles hold it and most pages show it as a menu, notice or the like.
Hosts with many or long pages are cut into groups.

A null or empty page has an empty text. Pages are told apart by id and url.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tokens of a repeated run, pages that must share it (and their least share of the group), and pages and bytes of a group.
RUN, RUN_PAGES, RUN_SHARE, GROUP_PAGES, GROUP_BYTES = 8, 3, 0.1, 1000, 1 << 24
#: Share of the pages that must show a block around their texts before it is taken out of articles.
AROUND_SHARE = 0.5
#: Where a token stands: on a page that marks no article, in an article, or in what surrounds either.
_OPEN, _ARTICLE, _AROUND = range(3)

#: Comments, elements whose whole content goes, and single tags. Plain-text elements reach to the end of the page if
#: nothing closes them; of the others an unclosed start is a mere tag, so that it takes no article with it.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(noscript|template|svg|iframe|select|button)\b(?:(?!<\2\b).)*?</\2\s*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>|<[a-z][^<>]*\Z", re.S | re.I)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
CHROME_TAGS = set("nav footer aside form dialog menu".split())
CHROME_NAMES = set("ad ads advert advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal newsletter "
                   "subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus replies share social "
                   "related recommended widget".split())
NESTING = set("div section article main nav footer header aside form dialog menu ul ol table figure details".split())


def _is_chrome(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in CHROME_TAGS or tag == "header" and not in_main:
        return True
    if tag in ("body", "html", "main") or not attributes:
        return False
    given = {name.lower(): "".join(value) for name, *value in reversed(_ATTRIBUTE.findall(attributes))}  # the first of a name counts
    for name in " ".join(given.get(k, "") for k in ("class", "id", "role")).lower().split():
        parts = re.split(r"[-_]+", name)
        if parts[0] not in ("has", "with", "no") and (parts[0] in CHROME_NAMES or parts[-1] in CHROME_NAMES):
            return True
    return "hidden" in given or given.get("aria-hidden", "").strip().lower() == "true" or bool(_NOT_SHOWN.search(given.get("style", "")))


def page_blocks(html: str) -> tuple[bool, list[str]]:
    """Whether the page marks its main text, and that text's blocks or else all that may belong to it."""
    return page_parts(html)[:2]


def page_parts(html: str) -> tuple[bool, list[str], list[str]]:
    """What ``page_blocks`` tells, and the blocks of menus, notices and the like."""
    main, other, around, parts = [], [], [], []
    open_tags: list[tuple[str, bool, bool]] = []  # name, chrome, main: each holds for all inside
    chrome = inside = marked = False
    at = 0

    def end_block():
        if parts:
            if text := " ".join("".join(parts).split()):
                (around if chrome else main if inside else other).append(text)
            parts.clear()

    for tag in _TAG.finditer(html):
        if tag.start() > at:
            parts.append(unescape(html[at : tag.start()]))
        at = tag.end()
        name = (tag[4] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name in INLINE and not (any(x[0] == name for x in open_tags) or tag[5] and not tag[3] and _is_chrome(name, tag[5], inside)):
            continue
        elif name:
            end_block()
            if name in NESTING or name in INLINE:
                if not tag[3]:
                    is_main = name in ("article", "main")
                    open_tags.append((name, chrome, inside))
                    chrome = chrome or _is_chrome(name, tag[5], inside)
                    inside = inside or is_main
                    marked = marked or is_main and not chrome
                elif any(x[0] == name for x in open_tags):
                    while True:
                        closed, chrome, inside = open_tags.pop()
                        if closed == name:
                            break
        elif tag[1] or tag[2]:
            end_block()
    parts.append(unescape(html[at:]))
    end_block()
    return marked, main if marked else other, around


def own_texts(pages: list[tuple[bool, list[str], list[str]]]) -> list[str]:
    """The text of each of a site's pages, given by their ``page_parts``, without runs of ``RUN`` tokens and more that the site repeats."""
    if len(pages) < RUN_PAGES:
        return [" ".join(blocks) for _, blocks, _ in pages]
    stream, lengths, places, owners = [], [], [], []  # one entry a block, but for the stream
    for k, (marked, blocks, around) in enumerate(pages):
        for place, part in ((_ARTICLE if marked else _OPEN, blocks), (_AROUND, around)):
            for block in part:
                words = block.split()
                stream += words
                stream += [""] * RUN
                lengths.append(len(words))
                places.append(place)
                owners.append(k)
    if not stream:
        return ["" for _ in pages]
    lengths = np.array(lengths)
    ends = np.cumsum(lengths + RUN)
    block = np.repeat(np.arange(len(lengths)), lengths + RUN)
    left = np.maximum(ends[block] - RUN - np.arange(len(stream)), 0)  # tokens up to the end of the block
    place, owner = np.array(places)[block], np.array(owners)[block]

    rank = pd.factorize(np.array(stream, dtype=object), sort=True)[0].astype(np.int64) + 1
    width = 1
    while width < RUN:  # prefix doubling: order of the suffixes by their first 2 * width tokens
        after = np.append(rank[width:], np.zeros(width, np.int64))
        rank = np.unique(rank * (len(rank) + 2) + after, return_inverse=True)[1].astype(np.int64) + 1
        width *= 2

    def shared(where: np.ndarray, text: np.ndarray, least: float) -> np.ndarray:
        """For every rank, whether enough different texts have it ``where``."""
        pairs = np.unique(rank[where] * len(pages) + text[where])
        return np.bincount(pairs // len(pages), minlength=rank.max() + 1) >= max(RUN_PAGES, least)

    starts = np.append(True, block[1:] != block[:-1])
    whole = (place == _OPEN) & ((left >= RUN) | starts & (left > 0))  # shorter runs count only as whole blocks
    n_marked = sum(marked for marked, _, _ in pages)
    hit = whole & shared(whole, owner, RUN_SHARE * (len(pages) - n_marked))[rank]
    if n_marked:
        first: dict[str, int] = {}  # copies of an article are one text
        text = np.array([first.setdefault(" ".join(blocks), k) for k, (_, blocks, _) in enumerate(pages)])[owner]
        long = left >= RUN
        in_article = long & (place == _ARTICLE)
        around_most = shared(long & (place == _AROUND), owner, AROUND_SHARE * len(pages))
        hit |= in_article & (shared(in_article, text, RUN_SHARE * n_marked) & around_most)[rank]

    covered = np.zeros(len(rank) + RUN + 1, np.int64)
    hits = np.flatnonzero(hit)
    np.add.at(covered, hits, 1)
    np.add.at(covered, hits + np.minimum(RUN, left[hits]), -1)
    repeated = (np.cumsum(covered)[: len(rank)] > 0) & (left > 0)
    all_repeated = np.bincount(block, repeated) == lengths
    kept = (left > 0) & (place != _AROUND) & ~np.where(place == _ARTICLE, all_repeated[block], repeated)
    texts: list[list[str]] = [[] for _ in pages]
    for i in np.flatnonzero(kept):
        texts[owner[i]].append(stream[i])
    return [" ".join(t) for t in texts]


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages``' ids and urls with the main ``text`` of the whole html."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col).cast("string"), "^[^/]*//([^/?#]*)", 1)), F.lit(""))
    source = pages.select(F.col(id_col), F.col(url_col), host.alias("_host"), F.col(html_col).cast("string").alias("_html"))
    ids = source.schema.fields[:2]
    parts = T.StructType([*ids, *T.StructType.fromDDL("_host string, marked boolean, blocks array<string>, around array<string>").fields])
    out = T.StructType([*ids, T.StructField("text", T.StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marked, blocks, around = zip(*[page_parts(html.as_py() or "") for html in batch.column("_html")]) if len(batch) else ([], [], [])
            texts = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(marked, pa.bool_()), pa.array(blocks, texts), pa.array(around, texts)],
                                             names=parts.names)

    def clean(group: pa.Table) -> pa.Table:
        found = own_texts(list(zip(*[group.column(c).to_pylist() for c in ("marked", "blocks", "around")])))
        return group.select(out.names[:2]).append_column("text", pa.array(found, pa.string()))

    # Few hosts need more than one group, so their list is short.
    groups = F.ceil(F.greatest(F.count(F.lit(1)) / GROUP_PAGES, F.sum(F.octet_length("_html")) / GROUP_BYTES))
    large = source.groupBy("_host").agg(groups.alias("_groups")).where("_groups > 1")
    grouped = source.mapInArrow(read, parts).join(F.broadcast(large), "_host", "left") \
        .withColumn("_group", F.pmod(F.xxhash64(id_col, url_col), F.coalesce("_groups", F.lit(1))))
    return grouped.groupBy("_host", "_group").applyInArrow(clean, out)
