"""Parse an HTML page into a tree of block elements with text blocks as leaves. Malformed HTML is parsed best-effort."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Tags that start a new block, void tags (no end tag), and tags implicitly closed by a sibling in the same group.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SIBLING_TAGS = {
    tag: group for group in (("li",), ("dd", "dt"), ("td", "th")) for tag in group
}
_SIBLING_TAGS["tr"] = ("td", "th", "tr")
# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright foot footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share side sidebar social sponsor sponsored subscribe topbar
    widget
    """.split())
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <[!?][^>]*>?
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | ([^<]+|<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")


class Block(NamedTuple):
    """A text block with its link density (`link_share`) and the `zone` of its parent element."""

    text: str
    link_share: float
    zone: str


@dataclass(slots=True)
class Element:
    """A node in the page tree.

    `label` combines the tag, the zone and the words in the class, id and role attributes. `zone` is 'article', 'main',
    'chrome' (boilerplate) or 'page'.
    """

    tag: str
    label: str
    zone: str
    children: list["Element | Block"] = field(default_factory=list)


def parse_page(markup: str) -> Element:
    """Parse HTML and return the body element.

    Scripts, styles, comments and the title are dropped; other inline elements are flattened into text.
    """
    stack, text_parts, link_chars, in_link = [Element("", "body", "page")], [], 0, False
    open_tags = Counter()

    def pop_element() -> str:
        open_tags[stack[-1].tag] -= 1
        return stack.pop().tag

    def flush_block() -> None:
        nonlocal link_chars
        raw_text = "".join(text_parts)
        if text := " ".join(raw_text.split()):
            stack[-1].children.append(
                Block(text, min(link_chars / len(text), 1), stack[-1].zone)
            )
        text_parts.clear()
        link_chars = 0

    for _, closing_slash, tag, attributes, text in _TOKEN.findall(markup):
        if text:
            text_parts.append(html.unescape(text))
            link_chars += in_link and len(text_parts[-1].strip())
        elif not (tag := tag.lower()) or tag in ("html", "head", "body"):
            continue
        elif closing_slash:
            in_link &= tag != "a"
            if open_tags[tag] or tag in _BLOCK_TAGS:
                flush_block()
            while open_tags[tag] and pop_element() != tag:
                pass
        else:
            in_link |= tag == "a" and "href" in attributes.lower()
            element = _build_element(tag, attributes, stack[-1].zone)
            if tag in _BLOCK_TAGS or (
                element.zone != stack[-1].zone and tag not in _VOID_TAGS
            ):
                flush_block()
                while _is_closed_by(stack[-1].tag, tag):
                    pop_element()
                if tag not in _VOID_TAGS and not attributes.endswith("/"):
                    stack[-1].children.append(element)
                    stack.append(element)
                    open_tags[tag] += 1
    flush_block()
    return stack[0]


def _is_closed_by(open_tag: str, tag: str) -> bool:
    return (
        tag in _BLOCK_TAGS and tag != "br"
        if open_tag == "p"
        else open_tag in _SIBLING_TAGS.get(tag, ())
    )


def _build_element(tag: str, attributes: str, parent_zone: str) -> Element:
    words, role, is_hidden = [], None, False
    if attributes and tag != "a":
        attr_values = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes.lower())
        }
        identifiers = " ".join(
            attr_values.get(name, "") for name in ("class", "id", "role")
        )
        words = re.findall("[a-z]+", _STATE_CLASS.sub("", identifiers))
        role = attr_values.get("role")
        is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", "")
    if is_hidden:
        zone = "chrome"
    elif tag == "main" or role == "main":
        zone = "main"
    elif tag == "article" and parent_zone != "chrome" and "comment" not in words:
        zone = "article"
    elif tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words):
        zone = "chrome"
    elif (
        parent_zone == "page"
        and "header" in (tag, *words)
        and _ARTICLE_WORDS.isdisjoint(words)
    ):
        zone = "chrome"
    else:
        zone = parent_zone
    return Element(tag, " ".join((tag, zone, *words)), zone)
