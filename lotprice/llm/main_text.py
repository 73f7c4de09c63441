"""Extract the main text of web pages by wrapper induction.

Pages of one host share a template. Each page's tree of block elements is
aligned with the host's most frequent tree by simple tree matching, which gives
every element a slot in the host's wrapper. A text that a slot shows on nearly
all different pages is template; all else is content, unless its element says
that it is something else (menu, advert, comments, ...).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotprice.llm.dom import parse, tree
from lotprice.llm.storage import stored

# A constant text is evidence if its slot holds this many texts, or on a smaller host
# one for every page, of which there must be a few.
LEAST_PAGES = 10
FEW_PAGES = 3
CONSTANT_SHARE = 0.9
BROADCAST_NUMBERS = 2_000_000

# Elements, and words in an element's class, id or role, that mark other things than main text.
NOT_MAIN_TAGS = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head", "fieldset", "object", "audio",
                 "video", "canvas", "map"}
NOT_MAIN_NAMES = {
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar", "footer",
    "sidebar", "aside", "complementary", "contentinfo", "ad", "ads", "advert", "adverts", "advertisement", "banner",
    "promo", "promotion", "sponsor", "sponsored", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup",
    "modal", "overlay", "comment", "comments", "reply", "replies", "respond", "disqus", "share", "sharing", "social",
    "related", "recommended", "newsletter", "subscribe", "subscription", "signup", "login", "search", "widget",
    "copyright", "disclaimer", "hidden"}
_ROOTS = {"html", "body", "article", "main"}
_HANDED_DOWN = NOT_MAIN_TAGS | NOT_MAIN_NAMES | _ROOTS
# Words that make a name speak of a page's state (no-sidebar, comments-open), and of its layout (content-sidebar-wrap).
STATES = {"no", "without", "with", "has", "is", "open", "closed", "enabled", "disabled"}
LAYOUT = {"wrap", "wrapper", "container", "content", "layout", "inner", "outer", "page", "site", "body", "row", "column"}


def _names_other(names: list[str]) -> tuple[bool, bool]:
    """Whether names of an element mark other things than main text, and whether
    only names that also speak of layout do."""
    marks = []
    for name in names:
        words = name.split("-")
        found = NOT_MAIN_NAMES & set(words)
        if found == {"widget"} and words[0] != "widget":  # page builders put every paragraph in one
            continue
        if found and not STATES & set(words):
            marks.append(bool(LAYOUT & set(words)))
    return bool(marks), all(marks)


def allowed(form: str, blocks: list[tuple[int, str]]) -> list[bool]:
    """For each element of a form, whether its tag and names allow main text.

    An element with most of the page's text is not left out for a name that also
    speaks of layout, nor for any name if it holds the ``main`` element or the
    first heading. Where a page has an ``article`` or ``main`` element, only what
    lies in one is allowed; a ``header`` is allowed only there."""
    labels, children = tree(form)
    result, inside = [True] * len(labels), [False] * len(labels)
    tags = [label.split(".")[0] for label in labels]
    for node, tag in enumerate(tags):  # parents come before their children
        result[node] &= tag not in NOT_MAIN_TAGS
        for child in children[node]:
            result[child] &= result[node]
    size, heads = [0] * len(labels), [tag in ("main", "h1") for tag in tags]
    for node, text in blocks:
        size[node] += len(text) if result[node] else 0
    for node in reversed(range(len(labels))):
        size[node] += sum(size[child] for child in children[node])
        heads[node] |= any(heads[child] for child in children[node])
    for node, label in enumerate(labels):
        tag, *names = label.split(".")
        words = {word for name in names if not STATES & set(name.split("-")) for word in name.split("-")}
        inside[node] |= tag in ("article", "main") or (tag not in _ROOTS and "main" in words)
        if tag not in _ROOTS:
            other, by_layout = _names_other(names)
            if other and not (2 * size[node] > size[0] and (by_layout or heads[node])):
                result[node] = False
        if (tag == "header" or (tag not in _ROOTS and "header" in words)) and not inside[node]:
            result[node] = False
        for child in children[node]:
            inside[child] |= inside[node]
            result[child] &= result[node]
    if any(a and b for a, b in zip(result, inside)):
        result = [a and b for a, b in zip(result, inside)]
    return result


def aligned_slots(reference: str, form: str) -> list[str]:
    """The wrapper slot of each element of ``form``: the number of the element
    of ``reference`` that simple tree matching (Yang 1991) pairs it with, or the
    path of labels to an element without a partner."""
    if reference == form:
        return [str(k) for k in range(form.count(",") + form.count("(") + 1)]
    (labels, children), (others, below) = tree(reference), tree(form)
    tables: dict[tuple[int, int], list[list[int]]] = {}

    def match(a: int, b: int) -> int:
        if labels[a] != others[b]:
            return 0
        if (a, b) not in tables:
            table = [[0] * (len(below[b]) + 1)]
            for x in children[a]:
                row = [0]
                for j, y in enumerate(below[b]):
                    row.append(max(row[j], table[-1][j + 1], table[-1][j] + match(x, y)))
                table.append(row)
            tables[a, b] = table
        return tables[a, b][-1][-1] + 1

    slots = [""] * len(others)
    match(0, 0)
    todo: list[tuple[int, int]] = [(0, 0)]
    while todo:
        a, b = todo.pop()
        slots[b] = str(a)
        if (a, b) not in tables:
            continue
        table, i, j = tables[a, b], len(children[a]), len(below[b])
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((children[a][i], below[b][j]))
    for node, label in enumerate(others):
        slots[node] = slots[node] or f"/{label}"
        for child in below[node]:
            slots[child] = slots[child] or f"{slots[node]}/{others[child]}"
    return slots


_HOST = re.compile(r"(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", re.IGNORECASE)


def host_of(url: str | None) -> str:
    found = _HOST.match(url or "")
    return found[1].lower() if found else ""


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms, hosts, nodes, texts = [], [], [], []
        for url, html in zip(batch.column("url").to_pylist(), batch.column("html").to_pylist()):
            form, blocks = parse(html or "", _HANDED_DOWN)
            may_hold = allowed(form, blocks)
            blocks = [b for b in blocks if may_hold[b[0]]]
            hosts.append(host_of(url))
            forms.append(form)
            nodes.append([b[0] for b in blocks])
            texts.append([b[1] for b in blocks])
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(hosts, pa.string()), pa.array(forms, pa.string()),
             pa.array(nodes, pa.list_(pa.int32())), pa.array(texts, pa.list_(pa.string()))],
            ["page_id", "url", "host", "form", "nodes", "texts"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``
    (page_id, url, html).

    ``text`` has one line per block of the main text, in page order; it is empty
    if there is none, also for a null or empty page. Pages without a host are
    treated as one host's. Pages with the same blocks count once, however many
    copies a host has. On a host with fewer than three different pages nothing
    counts as template and only the elements' tags and names decide.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    parsed = stored(pages.select("page_id", "url", "html").mapInArrow(
        _parsed, f"page_id {id_type}, url string, host string, form string, nodes array<int>, texts array<string>"),
        "page-blocks").withColumn("form_id", F.xxhash64("form"))

    @F.arrow_udf("array<string>")
    def slots(reference: pa.Array, form: pa.Array) -> pa.Array:
        return pa.array([aligned_slots(a, b) for a, b in zip(reference.to_pylist(), form.to_pylist())],
                        pa.list_(pa.string()))

    forms = parsed.groupBy("host", "form_id").agg(F.count("*").alias("pages"), F.first("form").alias("form"))
    reference = forms.groupBy("host").agg(F.max_by("form", F.struct("pages", "form_id")).alias("reference"))
    wrapper = (forms.join(reference, "host").select("host", "form_id", slots("reference", "form").alias("slots"))
               .select("host", "form_id", F.posexplode("slots").alias("node", "slot")))
    different = parsed.select("host", "form_id", "nodes",
                              F.transform("texts", lambda text: F.xxhash64(text)).alias("text_ids")).distinct()
    shown = (different.select("host", "form_id", F.explode(F.arrays_zip("nodes", "text_ids")).alias("block"))
             .groupBy("host", "form_id", F.col("block.nodes").alias("node"), F.col("block.text_ids").alias("text_id"))
             .count())
    hosts = different.where(F.size("nodes") > 0).groupBy("host").agg(F.count("*").alias("host_pages"))
    enough = F.least(F.lit(LEAST_PAGES), F.greatest(F.lit(FEW_PAGES), F.col("host_pages")))
    template = (shown.join(wrapper, ["host", "form_id", "node"]).groupBy("host", "slot", "text_id")
                .agg(F.sum("count").alias("count"))
                .groupBy("host", "slot").agg(F.sum("count").alias("all"), F.max("count").alias("most"),
                                            F.max_by("text_id", "count").alias("text_id"))
                .join(hosts, "host").where((F.col("all") >= enough) & (F.col("most") >= CONSTANT_SHARE * F.col("all")))
                .join(wrapper, ["host", "slot"])
                .groupBy("host", "form_id").agg(F.collect_set(F.struct("node", "text_id")).alias("template")))
    # A template list of checked size goes to the texts; only a larger one moves them.
    template = stored(template, "page-templates")
    if template.agg(F.coalesce(F.sum(2 * F.size("template") + 20), F.lit(0))).first()[0] <= BROADCAST_NUMBERS:
        template = F.broadcast(template)
    kept = F.filter(F.arrays_zip("nodes", "texts"),
                    lambda block: ~F.coalesce(F.array_contains("template", F.struct(
                        block["nodes"].alias("node"), F.xxhash64(block["texts"]).alias("text_id"))), F.lit(False)))
    return (parsed.join(template, ["host", "form_id"], "left")
            .select("page_id", "url", F.array_join(F.transform(kept, lambda block: block["texts"]), "\n").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
