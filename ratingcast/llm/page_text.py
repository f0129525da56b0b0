"""Main text of web pages, with page templates learned per host and layout by tree alignment.

Pages are parsed to trees of block elements.  Some pages of each host, and of each layout within it, are
aligned with each other by simple tree matching; text that returns at the same place is a candidate for the
template.  The candidates are then aligned with all pages, and those that stay the same on most of them make
the template.  When a page is read, it is aligned with the templates of its host and its layout, the constant
text is dropped, and of the varying slots those in menus, footers, adverts, comments and the like.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingcast.session import stored

SAMPLE_PAGES = 12
LEAST_PAGES = 5
CONSTANT_SHARE = 0.8
COPY_SHARE = 0.8
#: Blocks that are nested deeper are no nodes of their own; their text belongs to the block around them.
DEEPEST = 150
#: Pairs of lines in two subtrees up to which parts are compared one by one; beyond, one is compared with all at once.
PAIRS_ONE_BY_ONE = 250_000
#: Numbers of matched lines that are kept for later rows of the table.
CACHED_COUNTS = 10_000_000
#: Lines that may stay without a match at first; more are allowed as needed.
FIRST_MISSED = 64
LAYOUT_DEPTH = 4
BROADCAST_BYTES = 16_000_000

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
#: Elements that begin a new block of text; all others are part of a line.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks whose nesting tells page layouts apart.
_CONTAINERS = frozenset("article aside div footer form header main nav section table".split())
#: Blocks whose text is told apart from that around them.
_MARKED = frozenset("article main header".split())
#: Elements whose content is never text of the page.
_RAW = frozenset("script style title textarea noscript iframe template xmp noembed noframes".split())
_DROPPED = frozenset("""head nav aside footer form dialog menu search button select svg canvas object audio video map
    datalist""".split())
#: Parts of an element's class, id, role or label that mark it as something else than content ...
_SIDE_WORDS = frozenset("""ad ads adsense advert adverts advertisement advertisements advertising sponsor sponsored sponsors
    promo promos promotion banner banners cookie cookies consent gdpr notice notices alert alerts popup modal overlay sidebar side
    complementary menu menus nav navbar navigation breadcrumb breadcrumbs footer contentinfo masthead comment comments commentlist
    disqus discussion replies respond share sharing social related recommended recommendations newsletter subscribe subscription
    signup login search pagination pager toolbar widget widgets copyright""".split())
#: ... if no other words than these stand beside them, so that ``site-footer`` does and ``has-sidebar`` doesn't.
_PLACE_WORDS = frozenset("""site page main global top bottom left right upper lower primary secondary post article entry user reader
    box bar block container wrapper wrap section list items item links link buttons button icons area inner outer panel group row
    unit slot text message form module""".split())
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Open elements that a new element of the same kind closes.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article main section div body html".split())


class Node:
    """A block element: its parts are lines of text (``Line``) and other blocks."""

    __slots__ = ("tag", "side", "parts", "deep")

    def __init__(self, tag: str, side: bool = False):
        self.tag, self.side, self.parts = tag, side, []
        self.deep: str | None = None


class Line:
    """Text between two block boundaries, and how many of its characters are links."""

    __slots__ = ("text", "linked")

    def __init__(self, text: str, linked: int):
        self.text, self.linked = text, linked


def parse(source: str) -> Node:
    """The tree of block elements of a page; unclosed and misplaced tags are tolerated."""
    root = Node("html")
    open_ = [root]
    words: list[str] = []
    linked = links = 0
    muted: list[tuple[str, int]] = []  # open elements whose text is dropped, and how many blocks were open around them
    last_end: dict[str, int] = {}
    times_open: Counter[str | None] = Counter()  # by tag, and by kind for those nested too deeply

    def end_blocks(depth: int):
        """Close the blocks from this depth on."""
        for node in open_[depth:]:
            times_open[node.tag] -= 1
            times_open[node.deep] -= 1
        del open_[depth:]

    def add(node: Node, opened: bool):
        """Put a block into the open one; far down only the first of each kind that matters becomes a node."""
        if len(open_) >= DEEPEST:
            kind = "(side)" if node.side else f"({node.tag})" if node.tag in _MARKED else None
            if kind and not times_open[kind]:
                node.deep = kind
            else:
                node.parts = open_[-1].parts
        if node.parts is not open_[-1].parts:
            open_[-1].parts.append(node)
        if opened:
            open_.append(node)
            times_open[node.tag] += 1
            times_open[node.deep] += 1

    def end_line():
        nonlocal words, linked
        text = " ".join("".join(words).split())
        if text:
            open_[-1].parts.append(Line(text, linked))
        words, linked = [], 0

    def unmute(at: int):
        """At the border of a block, end the muted elements that its parent closed or that are never closed."""
        while muted and (muted[-1][1] > len(open_) or ends_before(muted[-1][0], at)):
            muted.pop()

    def ends_before(name: str, at: int) -> bool:
        if name not in last_end:
            last_end[name] = max((m.start() for m in re.finditer(rf"</{re.escape(name)}\b", source, re.I)), default=-1)
        return last_end[name] < at

    at, size = 0, len(source)
    while at < size:
        tag = _MARKUP.search(source, at)
        if (begin := tag.start() if tag else size) > at and not muted:
            text = html.unescape(source[at:begin])
            words.append(text)
            linked += len(text) if links else 0
        if not tag:
            break
        at = tag.end()
        closing, name, rest = tag.groups()
        if name is None:
            continue
        name = name.lower()
        empty = not closing and rest.endswith("/")
        if empty and name not in _BLOCKS and name not in _VOID:
            continue
        if name in _RAW and not closing:
            close = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(source, at)
            at = close.end() if close else size
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            words.append(" ")
        elif name in _BLOCKS:
            end_line()
            if closing:
                for depth in range(len(open_) - 1 if times_open[name] else 0, 0, -1):
                    if open_[depth].tag == name:
                        end_blocks(depth)
                        break
                unmute(at)
                continue
            unmute(at)
            closed = _CLOSED_BY.get(name, {"p"})
            outside = muted[-1][1] - 1 if muted and name not in _CLOSED_BY else 0
            ended = len(open_)
            for depth in range(len(open_) - 1, outside, -1):
                if open_[depth].tag in closed:
                    ended = depth
                elif open_[depth].tag in _SCOPES:
                    break
            end_blocks(ended)
            unmute(at)
            links = 0
            if name not in _VOID and name not in ("html", "body"):
                add(Node(name, name in _DROPPED or _is_side(rest)), opened=not empty)
        elif name in _DROPPED and name not in _VOID:
            if not closing:
                muted.append((name, len(open_)))
            elif any(name == tag for tag, _ in muted):
                while muted.pop()[0] != name:
                    pass
        elif name not in _VOID and not closing and rest and _is_side(rest):
            close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
            at = close.end() if close else at
    end_line()
    return root


def _is_side(attributes: str) -> bool:
    if not attributes or "=" not in attributes and "hidden" not in attributes.lower():
        return False
    return bool(_HIDDEN.search(attributes)) or any(
        _names_side(name) for _, value in _NAMES.findall(attributes) for name in value.strip("\"'").split())


@lru_cache(maxsize=65_536)
def _names_side(name: str) -> bool:
    parts = {part.lower() for part in _PARTS.findall(name)}
    return not parts.isdisjoint(_SIDE_WORDS) and parts <= _SIDE_WORDS | _PLACE_WORDS


class Branch:
    """A block with only those of its lines that another page has too.

    Equal branches have equal keys; ``size`` is the number of lines.
    """

    __slots__ = ("tag", "parts", "key", "size")

    def __init__(self, tag: str, parts: list[Branch | Line]):
        self.tag, self.parts = tag, parts
        self.key = hash((tag, *[_key(p) for p in parts]))
        self.size = sum(_size(p) for p in parts)


def _key(part: Branch | Line) -> int:
    return part.key if isinstance(part, Branch) else hash(part.text)


def _size(part: Branch | Line) -> int:
    return part.size if isinstance(part, Branch) else 1


def _prune(node: Node, texts: set[str]) -> Branch:
    parts = [_prune(p, texts) if isinstance(p, Node) else p for p in node.parts if isinstance(p, Node) or p.text in texts]
    return Branch(node.tag, [p for p in parts if _size(p)])


def equal_lines(a: Node, b: Node) -> list[tuple[Line, Line]]:
    """Lines with the same text at matching places of two trees.

    Simple tree matching: blocks match if their tags are equal, and their parts match in order, such that most lines
    do.  Lines that only one tree has can't match, so they and the blocks that hold nothing else are left out before.
    """
    texts = {line.text for line in _lines(a)} & {line.text for line in _lines(b)}
    return match_parts(_prune(a, texts), _prune(b, texts)) if texts else []


def match_parts(a: Branch | Line, b: Branch | Line) -> list[tuple[Line, Line]]:
    """The matched lines of two parts, as many as can be."""
    if isinstance(a, Line) or isinstance(b, Line):
        return [(a, b)] if isinstance(a, Line) and isinstance(b, Line) and a.text == b.text else []
    if a.tag != b.tag:
        return []
    if a.key == b.key:
        return list(zip(_lines(a), _lines(b), strict=True))
    return _match_lists(a.parts, b.parts)


def _match_lists(xs: list, ys: list) -> list[tuple[Line, Line]]:
    first, most = 0, min(len(xs), len(ys))
    while first < most and _key(xs[first]) == _key(ys[first]):
        first += 1
    last = 0
    while last < most - first and _key(xs[-1 - last]) == _key(ys[-1 - last]):
        last += 1
    middle_x, middle_y = xs[first:len(xs) - last], ys[first:len(ys) - last]
    same = [*zip(xs[:first], ys[:first], strict=True), *zip(xs[len(xs) - last:], ys[len(ys) - last:], strict=True)]
    if len(middle_x) == len(middle_y) == 1:
        same += zip(middle_x, middle_y, strict=True)
        middle_x = []
    pairs = [pair for x, y in same for pair in match_parts(x, y)]
    if not middle_x or not middle_y:
        return pairs
    few = sum(map(_size, middle_x)) * sum(map(_size, middle_y)) <= PAIRS_ONE_BY_ONE
    return pairs + (_best_match if few else _best_long_match)(middle_x, middle_y)


def _best_match(xs: list, ys: list) -> list[tuple[Line, Line]]:
    """The match in order with most lines, by comparing every part with every other one."""
    table = [[0] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    found = {}
    for i, x in enumerate(xs):
        for j, y in enumerate(ys):
            found[i, j] = match_parts(x, y)
            table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + len(found[i, j]))
    pairs, i, j = [], len(xs), len(ys)
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += found[i, j]
    return pairs


class Shelf:
    """Parts of blocks side by side, so that a part of another page is compared with all of them at once."""

    def __init__(self, parts: list[Branch | Line]):
        self.marks = np.array([_mark(p) for p in parts], dtype=np.int64)
        inside = [p.parts if isinstance(p, Branch) else [] for p in parts]
        sizes = np.array([len(i) for i in inside])
        self.edges = np.append(0, np.cumsum(sizes))
        self.owner = np.repeat(np.arange(len(parts)), sizes)
        self.follows = np.diff(self.owner, prepend=-1) == 0
        self.inner = Shelf([p for i in inside for p in i]) if self.edges[-1] else None

    def matches(self, part: Branch | Line, begin: int, end: int) -> np.ndarray:
        """How many lines of ``part`` match those of each part from ``begin`` to ``end``."""
        same = self.marks[begin:end] == _mark(part)
        found = same.astype(np.int32)
        if isinstance(part, Line) or not same.any():
            return found
        left, right = self.edges[begin], self.edges[end]
        # One table row for all blocks: each block's counts begin above the highest ones of the block before.
        base = self.owner[left:right] * (part.size + 1)
        row = base
        for own in part.parts:
            matched = self.inner.matches(own, left, right)
            if matched.any():
                before = base if row is base else np.where(self.follows[left:right], np.append(0, row[:-1]), base)
                row = np.maximum.accumulate(np.maximum(row, before + matched))
        last = self.edges[begin + 1:end + 1][same] - left - 1
        found[same] = row[last] - base[last]
        return found


def _mark(part: Branch | Line) -> int:
    return hash((part.tag,)) if isinstance(part, Branch) else hash(part.text)


def _best_long_match(xs: list, ys: list) -> list[tuple[Line, Line]]:
    """The very pairs that ``_best_match`` finds, in less time and memory if there are many parts.

    A table holds the most lines that the first parts of both lists can match.  Only a band of it is filled: where one
    list is further on than the other by too many lines, too few are left to reach ``aim``.  If the best match
    doesn't reach it either, the band is widened.  Of the rows only some are kept, and those between filled again on the way back.
    """
    shelf = Shelf(ys)
    parts = {_key(x): x for x in xs}
    few = len(parts) * len(ys) <= CACHED_COUNTS
    passed_x, passed_y = (np.append(0, np.cumsum([_size(p) for p in side])) for side in (xs, ys))
    all_x, all_y = int(passed_x[-1]), int(passed_y[-1])

    def fill(row: np.ndarray, begin: int, end: int, step: int) -> list[np.ndarray]:
        """Every ``step``-th row of the table from ``begin`` on, and the row ``end``."""
        rows = []
        for i in range(begin, end):
            if (i - begin) % step == 0:
                rows.append(row.copy())
            a, b = int(low[i + 1]), int(high[i + 1])
            matched = everywhere(_key(xs[i]))[a - 1:b - 1] if few else nearby(_key(xs[i]), a - 1, b - 1)
            np.maximum(row[a:b], row[a - 1:b - 1] + matched, out=row[a:b])
            np.maximum.accumulate(row[a - 1:b], out=row[a - 1:b])
        return [*rows, row]

    everywhere = lru_cache(maxsize=None)(lambda key: shelf.matches(parts[key], 0, len(ys)))
    step = isqrt(len(xs)) + 1
    missed = FIRST_MISSED
    while True:
        aim = max(min(all_x, all_y) - missed, 0)
        low = np.maximum(np.searchsorted(passed_y, passed_x - (all_x - aim)), 1)
        high = np.searchsorted(passed_y, passed_x + (all_y - aim), side="right")
        nearby = lru_cache(maxsize=CACHED_COUNTS // int((high - low).max()))(lambda key, a, b: shelf.matches(parts[key], a, b))
        kept = fill(np.zeros(len(ys) + 1, dtype=np.int32), 0, len(xs), step)
        if kept[-1][-1] >= aim:
            break
        missed = min(16 * missed, min(all_x, all_y) - int(kept[-1][-1]))
    pairs, i, j = [], len(xs), len(ys)
    for block in range(len(kept) - 2, -1, -1):
        begin = block * step
        rows = fill(kept[block], begin, i, 1) if j else []
        while i > begin and j:
            row, above = rows[i - begin], rows[i - begin - 1]
            if row[j] == above[j]:
                i -= 1
            elif row[j] == row[j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs += match_parts(xs[i], ys[j])
    return pairs


def layout(source: str | None) -> str:
    """Which containers a page has within which, whatever their number and order, some levels deep."""
    def nesting(node: Node, depth: int) -> str:
        inside = {nesting(p, depth - 1) for p in node.parts if isinstance(p, Node) and p.tag in _CONTAINERS} if depth else ()
        return f"{node.tag}({' '.join(sorted(inside))})"
    return nesting(parse(source or ""), LAYOUT_DEPTH)


def _lines(node: Node | Branch) -> Iterator[Line]:
    for part in node.parts:
        if isinstance(part, Line):
            yield part
        else:
            yield from _lines(part)


def _template(tree: Node, kept: set[int]) -> str | None:
    """The lines of a tree whose ``id`` is in ``kept``, as a nested list in JSON, or None if there is none."""
    def build(node: Node) -> list | None:
        parts = [(p.text if id(p) in kept else None) if isinstance(p, Line) else build(p) for p in node.parts]
        parts = [p for p in parts if p is not None]
        return [node.tag, parts] if parts else None
    template = build(tree)
    return json.dumps(template, ensure_ascii=False) if template else None


def different_pages(trees: list[Node]) -> list[Node]:
    """The pages without those that share nearly all text with an earlier one, as copies of one article do."""
    kept: list[tuple[Node, dict[str, int]]] = []
    for tree in trees:
        chars = {line.text: len(line.text) for line in _lines(tree)}
        most = COPY_SHARE * sum(chars.values())
        if all(sum(n for text, n in chars.items() if text in other) < max(most, COPY_SHARE * sum(other.values()))
               for _, other in kept):
            kept.append((tree, chars))
    return [tree for tree, _ in kept]


def propose_template(pages: list[str]) -> str | None:
    """Text that may be constant on pages like these, or None if there is none.

    The page that has most lines in common with the others is aligned with each of them.  Lines with the same text
    at the matching place of two others are proposed.  Copies of one article count as one page, or the article would
    be taken for constant text.
    """
    trees = different_pages([parse(p) for p in pages])
    if len(trees) < LEAST_PAGES:
        return None
    texts = [{line.text for line in _lines(tree)} for tree in trees]
    spread = Counter(text for found in texts for text in found)
    best = max(range(len(trees)), key=lambda k: sum(2 * spread[text] > len(trees) for text in texts[k]))
    times = Counter(id(mine) for k, other in enumerate(trees) if k != best for mine, _ in equal_lines(trees[best], other))
    return _template(trees[best], {line for line, n in times.items() if n > 1})


def agreeing_lines(source: str, template: str) -> list[int]:
    """Numbers of the template's lines that have the same text at the matching place of a page."""
    tree = _template_tree(template)
    same = {id(mine) for mine, _ in equal_lines(tree, parse(source))}
    return [k for k, line in enumerate(_lines(tree)) if id(line) in same]


def keep_lines(template: str, numbers: list[int]) -> str | None:
    """The template with only the lines of these numbers, or None if there is none."""
    tree = _template_tree(template)
    lines = list(_lines(tree))
    return _template(tree, {id(lines[k]) for k in numbers})


@lru_cache(maxsize=4096)
def _template_tree(template: str) -> Node:
    def build(spec: list) -> Node:
        node = Node(spec[0])
        node.parts = [Line(p, 0) if isinstance(p, str) else build(p) for p in spec[1]]
        return node
    return build(json.loads(template))


def main_text(source: str | None, *templates: str | None) -> str:
    """The blocks of a page's main text, one per line.

    If the page marks its articles (or else its main part), only they count, those beside menus and comments
    before those within; otherwise all blocks do that consist less of links than of other text.
    """
    root = parse(source or "")
    known = {id(theirs) for template in templates if template for _, theirs in equal_lines(_template_tree(template), root)}

    def inside(node: Node, tag: str, sides: bool) -> Iterator[Node]:
        for part in node.parts:
            if isinstance(part, Node) and (sides or not part.side):
                if part.tag == tag:
                    yield part
                else:
                    yield from inside(part, tag, sides)

    def lines(node: Node, marked: bool) -> Iterator[str]:
        for part in node.parts:
            if isinstance(part, Line):
                if id(part) not in known and (marked or 2 * part.linked <= len(part.text)):
                    yield part.text
            elif not part.side and (marked or part.tag != "header"):
                yield from lines(part, marked)

    marked = next((found for sides in (False, True) for tag in ("article", "main")
                   if (found := list(inside(root, tag, sides)))), [])
    return "\n".join(text for node in marked or [root] for text in lines(node, bool(marked)))


def learn_templates(pages: DataFrame) -> DataFrame:
    """Templates (``_group``, ``_template``) of groups of pages, given as ``html``, its hash ``digest`` and ``groups``.

    Up to ``SAMPLE_PAGES`` different pages of a group propose its template.  A line stays if at least
    ``CONSTANT_SHARE`` of all other different pages of the group have it at the matching place.
    """
    different = pages.select(F.explode("groups").alias("_group"), "digest").distinct()
    group = Window.partitionBy("_group")
    chosen = different.withColumn("_rank", F.row_number().over(group.orderBy("digest"))) \
        .where(F.col("_rank") <= SAMPLE_PAGES).withColumn("_pages", F.count("*").over(group)) \
        .where(F.col("_pages") >= LEAST_PAGES).groupBy("digest").agg(F.collect_list("_group").alias("_groups"))
    samples = pages.select("digest", "html").join(stored(chosen, "sample-pages"), "digest") \
        .groupBy("digest").agg(F.first("html").alias("html"), F.first("_groups").alias("_groups")) \
        .select(F.explode("_groups").alias("_group"), "digest", "html")

    def propose(group: pd.DataFrame) -> pd.DataFrame:
        template = propose_template(group.sort_values("digest")["html"].tolist())
        return pd.DataFrame({"_group": group["_group"].iloc[:1], "_template": [template]}).dropna()

    @F.pandas_udf("array<int>")
    def agreeing(sources: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([agreeing_lines(s, t) for s, t in zip(sources, templates, strict=True)], dtype=object)

    @F.pandas_udf("string")
    def keep(templates: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([keep_lines(t, n) for t, n in zip(templates, numbers, strict=True)], dtype=object)

    proposed = stored(samples.groupBy("_group").applyInPandas(propose, "_group bigint, _template string"), "proposed-templates")
    compared = pages.select(F.explode("groups").alias("_group"), "digest", "html").join(_sent(proposed), "_group") \
        .select("_group", "digest", agreeing("html", "_template").alias("_lines")).dropDuplicates(["_group", "digest"])
    times = compared.select("_group", F.explode(F.array_append("_lines", F.lit(-1))).alias("_line")) \
        .groupBy("_group", "_line").agg(F.count("*").alias("_times"))
    every = times.where("_line = -1").select("_group", F.col("_times").alias("_pages"))
    constant = times.where("_line >= 0").join(every, "_group") \
        .where(F.col("_times") - 1 >= CONSTANT_SHARE * (F.col("_pages") - 1)) \
        .groupBy("_group").agg(F.collect_list("_line").alias("_constant"))
    return stored(proposed.join(constant, "_group").select("_group", keep("_template", "_constant").alias("_template")),
                  "templates")


def _sent(templates: DataFrame) -> DataFrame:
    """The templates, sent to all tasks when joined if they are not too large for that."""
    size = templates.agg(F.sum(F.length("_template"))).first()[0] or 0
    return F.broadcast(templates) if size <= BROADCAST_BYTES else templates


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html",
                 text_column: str = "text") -> DataFrame:
    """Add the main text of every page: no menus, headers, footers, sidebars, notices, adverts, forms or comments.

    White space within a block becomes one space and blocks are joined by line breaks.  Every host with at least
    ``LEAST_PAGES`` different pages has a template, and so has every layout with as many pages within a host; text
    that is constant by either is dropped.  Null and empty pages give an empty text; pages without a valid URL count
    as one host.  An existing column of the name ``text_column`` is replaced.

    However many pages a host has, only a sample of them meets in one task; the others are counted where they are.
    """
    @F.pandas_udf("string")
    def layouts(sources: pd.Series) -> pd.Series:
        return pd.Series([layout(s) for s in sources], dtype=object)

    @F.pandas_udf("string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([main_text(*row) for row in zip(*columns, strict=True)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1)), F.lit(""))
    grouped = pages.withColumn("_host", F.xxhash64(host)).withColumn("_layout", F.xxhash64(host, layouts(html_column)))
    templates = _sent(learn_templates(grouped.where(F.length(html_column) > 0).select(
        F.col(html_column).alias("html"), F.xxhash64(html_column).alias("digest"),
        F.array("_host", "_layout").alias("groups"))))
    for key in ("_host", "_layout"):
        grouped = grouped.join(templates.select(F.col("_group").alias(key), F.col("_template").alias(f"{key}_template")),
                               key, "left")
    return grouped.withColumn(text_column, read(html_column, "_host_template", "_layout_template")) \
        .select(*pages.columns, *([] if text_column in pages.columns else [text_column]))
