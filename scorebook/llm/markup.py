"""Read HTML into blocks of text, each with its part in the page."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

ARTICLE, OPEN, BOILERPLATE = "article", "open", "boilerplate"

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']\S*)))?""")
_SPACE = re.compile(r"\s+")

# Elements without text for readers, up to their end tag.
_UNREAD = {"script", "style", "template", "noscript", "textarea", "title", "iframe", "svg", "object"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div",
           "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head",
           "header", "hr", "html", "legend", "li", "main", "menu", "nav", "ol", "option", "p", "pre", "section",
           "select", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_BOILERPLATE_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog", "button", "select"}
_BOILERPLATE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu"}
# Class and id names of parts around an article. Compound names count if each of their words names such a part, its
# place or its form: comments-area and site-footer do, but has-sidebar and comments-open tell about something else.
_PART = (r"(?:ads?|advert[a-z0-9]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal"
         r"|nav[a-z0-9]*|newsletter|notices?|pagination|popup|promo[a-z0-9]*|related|share|sharing|sidebar|social"
         r"|sponsor[a-z0-9]*|subscribe|toolbar|widgets?)")
_PLACE = (r"(?:site|page|post|entry|article|main|global|primary|secondary|top|bottom|area|articles|bar|block|box|buttons?"
          r"|container|form|icons?|items?|links?|list|posts|section|slot|stories|unit|wrap|wrapper|\d+)")
_BOILERPLATE_NAMES = re.compile(rf"(?<!\S)(?:{_PLACE}[-_]+)*{_PART}(?:[-_]+(?:{_PART}|{_PLACE}))*(?!\S)", re.I)
_UNNAMED = {"html", "body", "article", "main"}
# An element of these ends where a sibling of the listed kinds begins.
_ENDS_BEFORE = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
                "th": {"td", "th", "tr"}, "option": {"option"}, "p": _BLOCKS - {"caption", "option", "legend", "summary"}}
_KEEPS_OPEN = {"ul", "ol", "dl", "table", "select", "article", "main", "body"}
_ENDED_BY = {tag: [open_tag for open_tag, ends in _ENDS_BEFORE.items() if tag in ends] for tag in _BLOCKS}


def _is_boilerplate(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _BOILERPLATE_TAGS or tag == "header" and not in_article:
        return True
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "role" and value.lower() in _BOILERPLATE_ROLES:
            return True
        if name in ("class", "id") and tag not in _UNNAMED and _BOILERPLATE_NAMES.search(value):
            return True
    return False


def blocks_of(html: str | None) -> list[tuple[str, str]]:
    """Blocks of a page in order, as (text, part).

    Character references are decoded and white space inside a block is one
    space. The part is ARTICLE inside an article or main element, BOILERPLATE
    in menus, headers, footers, sidebars, notices, adverts, forms and comments,
    else OPEN. Start and end tags may be missing as in any page.
    """
    blocks: list[tuple[str, str]] = []
    text: list[str] = []
    stack: list[tuple[str, str]] = [("", OPEN)]
    # How many elements of each name are open, so that most tags need no look at the stack.
    opened: Counter[str] = Counter()
    html, at = html or "", 0
    # No tag ends behind the last bracket, so unfinished ones are not looked for there.
    last = html.rfind(">") + 1

    def close_block() -> None:
        whole = _SPACE.sub(" ", unescape("".join(text))).strip()
        if whole:
            blocks.append((whole, stack[-1][1]))
        text.clear()

    def close_from(level: int) -> None:
        opened.subtract(name for name, _ in stack[level:])
        del stack[level:]

    while at < len(html):
        found = _TAG.search(html, at, last)
        if not found:
            text.append(html[at:].partition("<!--")[0])
            break
        text.append(html[at:found.start()])
        at = found.end()
        if found[0].startswith("<!--") and not found[0].endswith("-->"):
            break
        end, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if tag == "br":
            text.append(" ")
        if tag in _VOID and tag != "hr":
            continue
        part = stack[-1][1]
        if not end and tag in _UNREAD:
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = closing.end() if closing else len(html)
            continue
        if end:
            open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0) if opened[tag] else 0
            if tag in _BLOCKS or open_at and stack[open_at - 1][1] != part:
                close_block()
            if open_at:
                close_from(open_at)
            continue
        own = part if part == BOILERPLATE else BOILERPLATE if _is_boilerplate(tag, attributes, part == ARTICLE) else (
            ARTICLE if tag in ("article", "main") else part)
        if tag in _BLOCKS or own != part:
            close_block()
        for i in range(len(stack) - 1, 0, -1) if any(opened[name] for name in _ENDED_BY.get(tag, ())) else ():
            if tag in _ENDS_BEFORE.get(stack[i][0], ()):
                close_from(i)
                inherited = stack[-1][1]
                own = inherited if inherited == BOILERPLATE else BOILERPLATE if _is_boilerplate(
                    tag, attributes, inherited == ARTICLE) else ARTICLE if tag in ("article", "main") else inherited
                break
            if stack[i][0] in _KEEPS_OPEN:
                break
        if tag != "hr":
            stack.append((tag, own))
            opened[tag] += 1
    close_block()
    return blocks
