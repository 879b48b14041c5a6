"""The text blocks of an HTML page with what surrounds them."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)>", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
#: A slash at the end of a value without quotes belongs to the value.
_BARE_VALUE = re.compile(r"""=\s*[^\s"'>]+\Z""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no text of the page.
SKIPPED = frozenset("script style title textarea iframe noembed noframes xmp template svg select button object canvas noscript "
                    "annotation annotation-xml".split())
#: Of these, the ones that a slash at the end of the tag closes.
SLASH_CLOSED = frozenset("svg annotation annotation-xml".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: A new one of these ends an open one of the same kind.
SELF_CLOSING = frozenset("p li dd dt td th tr".split())
#: Elements that say what their content is for.
TELLING = frozenset("article aside blockquote figure footer form header li main menu nav section table".split())
#: Words in class, id and role attributes, by what they say about the content.
CUES = {
    "advert": "ad ads adv advert adverts advertisement advertising banner promo promotion sponsor sponsored",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "frame": "contentinfo copyright footer header masthead topbar",
    "side": "aside complementary rail recommended related sidebar trending widget",
    "notice": "alert banner consent cookie cookies gdpr modal newsletter notice notification paywall popup signup subscribe",
    "talk": "comment commentlist comments discussion disqus replies reply respond",
    "share": "follow share sharing social",
    "main": "article body content entry main post story text",
}
_CUE_OF = {word: {k for k, v in CUES.items() if word in v.split()} for word in " ".join(CUES.values()).split()}


class Block(NamedTuple):
    """A block's text, its features and the number of the element that holds it."""

    text: str
    features: tuple[str, ...]
    parent: int


def _cues(tag: str, attributes: str) -> set[str]:
    found = {f"in {tag}"} if tag in TELLING else set()
    if attributes:
        for value in _NAMED.findall(attributes):
            for word in _WORD.findall(value):
                found |= _CUE_OF.get(word.lower(), set())
        if _HIDDEN.search(attributes):
            found.add("hidden")
    return found


def _text_features(text: str, n_linked: int, tag: str) -> tuple[str, ...]:
    words = text.count(" ") + 1
    length = "1-2" if words < 3 else "3-9" if words < 10 else "10-29" if words < 30 else "30+"
    linked = n_linked / len(text)
    return ("any", f"{length} words", f"tag {tag if tag in ('p', 'li', 'td', 'div', 'pre') else 'h' if tag[0] == 'h' else 'other'}",
            "linked" if linked > 0.6 else "partly linked" if linked else "unlinked",
            "sentence" if text[-1] in ".!?…:;\"”" else "no sentence",
            *(["rights"] if "©" in text or "rights reserved" in text.lower() else []))


def page_blocks(html: str) -> list[Block]:
    """Split a page at its block elements, in page order.

    Character references are decoded and white space becomes one space. Unclosed
    and wrongly nested elements are allowed.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, frozenset[str], int]] = [("body", frozenset(), 0)]
    pieces: list[str] = []
    at = n_linked = n_elements = 0
    in_link = False

    def end_block() -> None:
        nonlocal n_linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                tag, cues, _ = stack[-1]
                holder = stack[-2][2] if tag in ("p", "li", "h1", "h2", "h3") and len(stack) > 1 else stack[-1][2]
                blocks.append(Block(text, (*_text_features(text, n_linked, tag), *sorted(cues)), holder))
            pieces.clear()
        n_linked = 0

    while True:
        found = _MARKUP.search(html, at)
        if (found.start() if found else len(html)) > at:
            text = unescape(html[at:found.start() if found else len(html)])
            pieces.append(text)
            if in_link:
                n_linked += len(text)
        if not found:
            end_block()
            return blocks
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag in SLASH_CLOSED and attributes.endswith("/") and not _BARE_VALUE.search(attributes):
            continue
        if tag in SKIPPED and not closing:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            if tag in ("script", "style", "title", "textarea") or end:
                at = end.end() if end else len(html)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            end_block()
            if closing:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
            elif tag != "hr":
                if stack[-1][0] == "p" or (tag in SELF_CLOSING and stack[-1][0] == tag):
                    stack.pop()
                n_elements += 1
                cues = _cues(tag, attributes)
                stack.append((tag, stack[-1][1] | cues if cues else stack[-1][1], n_elements))
