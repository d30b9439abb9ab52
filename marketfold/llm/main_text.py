"""Main text of web pages, by two passes of block rules.

The first pass judges each block of text by its stop words, length and links.
Blocks too short to judge then follow the nearest judged blocks around them.
Markup that names its own purpose (menus, adverts, forms, comments) is left out
beforehand, and what a page marks as its article is trusted. A class or id names
only the layout, not a purpose, if most of the text or the article stands under it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.tasks import map_batches
from marketfold.sources.files import read_source

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """the of and to in a is that it for was on are as with be by at from this an or not have but which they you
    der die und das den von zu mit ist des im für nicht ein eine dem auf auch es an werden aus er hat dass sie
    le la les de et des en un une du que est pour qui dans par plus pas au sur ne se ce il sont avec
    el los las y que del por con para una su al lo como más pero sus""".split()
)
MOST_LINKS = 0.5
SHORT_CHARS = 70
STOP_SHARE_GOOD, STOP_SHARE_FAIR = 0.30, 0.10
#: A page with a smaller share of stop words is in none of these languages.
STOP_SHARE_KNOWN = 0.05

_BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section summary table tbody td
    tfoot th thead title tr ul""".split()
)
#: Block elements whose end tag may be missing; they do not open a region.
_LOOSE = frozenset("p li dd dt td th tr option h1 h2 h3 h4 h5 h6 hr html body legend".split())
_LEFT_OUT = frozenset(
    """aside button canvas datalist dialog footer form head iframe menu nav noscript object search select svg template
    audio video map""".split()
)
_RAW = "script|style|textarea|title|xmp|noembed|noframes"
_PURPOSE = re.compile(
    r"""(?:^|[\s_-])(ad|ads|advert|adverts|advertisement|advertising|banner|breadcrumbs?|comments?|consent|cookies?
    |disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related
    |reply|replies|respond|share|sharing|sidebar|skip|social|sponsor|sponsored|subscribe|toolbar|widget)(?=$|[\s_-])""",
    re.I | re.X,
)
#: Purposes that often stand in the name of a wrapper around everything, as in
#: "text-widget" or "no-sidebar"; the likeliest first.
_WRAPPERS = "widget sidebar banner navbar nav menu toolbar modal promo social share sharing skip".split()
_NONE: frozenset[str] = frozenset()
_ROLE = frozenset("banner complementary contentinfo dialog form menu menubar navigation search alert".split())
_MARKUP = re.compile(
    rf"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""",
    re.S | re.I | re.X,
)
#: The end of a comment, or of an element whose contents are not markup.
_CLOSED = re.compile(rf"(?:--!?|<!--?|</(?:{_RAW})\s*)>\Z", re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)


@dataclass
class Block:
    """A run of text between block borders."""

    text: str
    link_chars: int
    in_article: bool


@dataclass
class Place:
    """Where text stands: in something left out, in a main (1) or article (2), and the
    purposes that classes and ids name, around that element and inside of it."""

    left_out: bool = False
    level: int = 0
    around: frozenset[str] = _NONE
    inside: frozenset[str] = _NONE

    def enter(self, name: str, rest: str) -> Place:
        """The place within an element."""
        purposes = None if self.left_out else _purposes(name, rest, self.level > 0)
        if purposes is None:
            return Place(True, self.level)
        level = {"main": 1, "article": 2}.get(name, 0)
        if level > self.level:
            return Place(False, level, self.around | self.inside)
        return Place(False, self.level, self.around, self.inside | purposes) if purposes else self


def _purposes(name: str, rest: str, in_article: bool) -> frozenset[str] | None:
    """Purposes that an element's class and id name; None if it is never main text."""
    if name in _LEFT_OUT or (name == "header" and not in_article):
        return None
    if not rest or name in ("html", "body", "article", "main"):
        return _NONE
    found: list[str] = []
    for key, value in _ATTRIBUTE.findall(rest):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "role" and value in _ROLE):
            return None
        if key in ("class", "id"):
            found += _PURPOSE.findall(value)
    return frozenset(found)


def page_blocks(page: str) -> list[Block]:
    """The page's text blocks outside of regions that are never main text."""
    runs: list[list[tuple[str, int, Place]]] = [[]]  # text, its characters in links, place
    regions: list[tuple[str, Place]] = []  # name, place around it
    place, in_link, at = Place(), False, 0
    around_heading: set[str] = set()
    # No tag begins after the last ">".
    marked = page.rfind(">") + 1

    def add(text: str) -> None:
        if text and not place.left_out:
            text = html.unescape(text)
            runs[-1].append((text, len(text.strip()) if in_link else 0, place))

    for match in _MARKUP.finditer(page[:marked]):
        add(page[at : match.start()])
        at = match.end()
        if at == marked and (match["raw"] or match[0].startswith("<!--")) and not _CLOSED.search(match[0]):
            at = len(page)  # the rest belongs to a script or comment without an end
        name = (match["name"] or "").lower()
        if not name:
            continue
        opening = not match["end"]
        if name == "a":
            in_link = opening
        elif name == "br":
            if not place.left_out:
                runs[-1].append((" ", 0, place))
        elif (name in _BLOCKS or name in _LEFT_OUT) and runs[-1]:
            runs.append([])
        if name == "h1" and opening and not place.left_out:
            around_heading |= place.around | place.inside
        if name in _LOOSE and opening:
            within = place.enter(name, match["rest"])
            if not place.left_out and within is not place:
                regions.append((name, place))
                place = within
        elif name in _LOOSE:
            if regions and regions[-1][0] == name:
                _, place = regions.pop()
        elif opening and not match["rest"].endswith("/") and (name in _BLOCKS or name in _LEFT_OUT or name == "span"):
            regions.append((name, place))
            place = place.enter(name, match["rest"])
        elif not opening:
            for i in range(len(regions) - 1, -1, -1):
                if regions[i][0] == name:
                    _, place = regions[i]
                    del regions[i:]
                    break
    add(page[at:])
    return _without_purposes(runs, frozenset(around_heading))


def _without_purposes(runs: list[list[tuple[str, int, Place]]], around_heading: frozenset[str]) -> list[Block]:
    """Blocks of the text that does not stand under the name of another purpose. A name
    around the main heading is one of layout. If no running text is left, so is the
    first name of a wrapper that holds some."""
    for wrappers in (_NONE, *({name} for name in _WRAPPERS), _WRAPPERS):
        blocks = _blocks_outside(runs, around_heading.union(wrappers))
        if any(len(b.text) >= SHORT_CHARS and b.link_chars <= MOST_LINKS * len(b.text) for b in blocks):
            return blocks
    return _blocks_outside(runs, around_heading)


def _blocks_outside(runs: list[list[tuple[str, int, Place]]], layout: frozenset[str]) -> list[Block]:
    kept = [[part for part in run if part[2].inside <= layout] for run in runs]
    # An article under such a name counts unless another one stands outside of them.
    top = max((place.level for run in kept for text, _, place in run if text.strip()), default=0)
    if any(p.level == top and p.around <= layout and text.strip() for run in kept for text, _, p in run):
        kept = [[part for part in run if part[2].around <= layout] for run in kept]
    blocks = []
    for run in kept:
        if text := " ".join("".join(part[0] for part in run).split()):
            blocks.append(Block(text, sum(part[1] for part in run), run[0][2].level > 0))
    return blocks


def _stop_share(text: str) -> float:
    tokens = re.findall(r"[^\W\d_]+", text.lower())
    return sum(token in STOP_WORDS for token in tokens) / max(1, len(tokens))


def _judge(block: Block, known_language: bool) -> bool | None:
    """First pass: main text, not main text, or too little to tell. In an unknown
    language, length and links decide alone."""
    if block.link_chars > MOST_LINKS * len(block.text):
        return None if block.in_article else False
    if len(block.text) < SHORT_CHARS:
        return None
    if block.in_article or not known_language:
        return True
    share = _stop_share(block.text)
    if share >= STOP_SHARE_GOOD:
        return True
    return None if share >= STOP_SHARE_FAIR else False


def main_text(page: str) -> str:
    """The page's article: its blocks in order, parted by empty lines.

    If the page marks an article, only that can be main text, and an undecided
    block in it is left out only if both judged neighbours are. Without any
    judged block, undecided ones stay.
    """
    blocks = page_blocks(page)
    if any(block.in_article for block in blocks):
        blocks = [block for block in blocks if block.in_article]
    known = any(block.in_article for block in blocks) or _stop_share(" ".join(b.text for b in blocks)) >= STOP_SHARE_KNOWN
    verdicts = [_judge(block, known) for block in blocks]
    decided = [i for i, verdict in enumerate(verdicts) if verdict is not None]
    kept, after = [], 0
    for i, block in enumerate(blocks):
        while after < len(decided) and decided[after] < i:
            after += 1
        if verdicts[i] is None:
            near = [decided[j] for j in (after - 1, after) if 0 <= j < len(decided)]
            closest = min((abs(j - i) for j in near), default=0)
            good = not near or any(verdicts[j] for j in near if block.in_article or abs(j - i) == closest)
        else:
            good = bool(verdicts[i])
        if good:
            kept.append(block.text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` per page; null or empty html gives an
    empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                texts = [main_text(page.as_py() or "") for page in batch["html"]]
                yield pa.RecordBatch.from_arrays(
                    [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    return map_batches(columns, extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_source(spark, source_dir, "pages"))
