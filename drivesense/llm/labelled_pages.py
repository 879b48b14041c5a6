"""Labelled pages to learn main-text extraction from, composed of common page parts."""

from __future__ import annotations

import random

_SYLLABLES = "an be co da el fi go ha in jo ka lu mi no or pa re sa te un va wi yo zu".split()


def _sentence(dice: random.Random, low: int, high: int) -> str:
    words = ["".join(dice.choices(_SYLLABLES, k=dice.randint(1, 4))) for _ in range(dice.randint(low, high))]
    return " ".join(words).capitalize()


def _prose(dice: random.Random) -> str:
    return " ".join(_sentence(dice, 1, 18) + dice.choice([".", ".", ".", "!", "?"]) for _ in range(dice.randint(1, 5)))


def _links(dice: random.Random, count: int) -> str:
    return "".join(f'<li><a href="/{k}">{_sentence(dice, 1, 4)}</a></li>' for k in range(count))


def _extra(dice: random.Random, kind: str) -> str:
    """A part of a page that isn't its main text."""
    text = dice.choice([_prose, lambda d: _sentence(d, 1, 8)])(dice)
    if kind == "menu":
        tag, name = dice.choice([("nav", ""), ("div", "menu"), ("ul", "navbar"), ("div", "main-nav"), ("nav", "breadcrumbs")])
        return f'<{tag} class="{name}"><ul>{_links(dice, dice.randint(2, 9))}</ul></{tag}>'
    if kind == "comments":
        tag, name = dice.choice([("section", "comments"), ("div", "comment-list"), ("ol", "commentlist"), ("div", "discussion")])
        each = dice.choice(["<div class='comment-body'><p>{}</p></div>", "<p>{}</p>", "<article class='comment'><p>{}</p></article>"])
        return f'<{tag} id="{name}">' + "".join(each.format(_prose(dice)) for _ in range(dice.randint(1, 6))) + f"</{tag}>"
    if kind == "form":
        return f"<form><p>{text}</p><label>{_sentence(dice, 1, 3)}</label><input name=q></form>"
    tag, name = dice.choice({
        "header": [("header", ""), ("div", "site-header"), ("div", "masthead")],
        "footer": [("footer", ""), ("div", "footer"), ("footer", "site-footer")],
        "side": [("aside", ""), ("div", "sidebar"), ("section", "related"), ("div", "widget")],
        "advert": [("div", "ad"), ("div", "ads banner"), ("section", "sponsored"), ("p", "promo")],
        "notice": [("div", "cookie-notice"), ("div", "newsletter"), ("div", "alert"), ("section", "consent popup")],
        "share": [("div", "social-share"), ("ul", "share")],
        "hidden": [("div", '" hidden data-x="')],
    }[kind])
    text = f"&copy; {text}" if kind == "footer" and dice.random() < 0.6 else text
    return f'<{tag} class="{name}">{text if tag == "p" or dice.random() < 0.5 else f"<p>{text}</p>"}</{tag}>'


def compose_page(dice: random.Random) -> tuple[str, list[str]]:
    """A page and the blocks of its main text."""
    kinds = ["menu", "header", "side", "advert", "notice", "share", "form", "hidden"]
    main = [_sentence(dice, 2, 12)]
    parts = [f"<h1>{main[0]}</h1>"]
    for _ in range(dice.randint(1, 12)):
        text = _sentence(dice, 1, 3) + "." if dice.random() < 0.15 else _prose(dice)
        main.append(text)
        tag = dice.choice(["p", "p", "p", "p", "p", "h2", "li", "blockquote", "td", "div"])
        text = text.replace(" ", ' <a href="/x">', 1) + "</a>" if dice.random() < 0.05 else text
        parts.append({"li": f"<ul><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(tag, f"<{tag}>{text}</{tag}>"))
        if dice.random() < 0.12:
            parts.append(_extra(dice, dice.choice(kinds[2:])))
    if dice.random() < 0.2:
        parts.append(_extra(dice, "comments"))
    tag, name = dice.choice([("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "entry-content"), ("div", ""), ("section", "story")])
    before = "".join(_extra(dice, k) for k in dice.choices(kinds, k=dice.randint(0, 4)))
    after = "".join(_extra(dice, k) for k in dice.choices([*kinds, "comments", "footer", "footer"], k=dice.randint(0, 4)))
    return f'<html><body>{before}<{tag} class="{name}">{"".join(parts)}</{tag}>{after}</body></html>', main


def compose_pages(count: int, seed: int) -> list[tuple[str, list[str]]]:
    """``count`` labelled pages; equal seeds give equal pages."""
    dice = random.Random(seed)
    return [compose_page(dice) for _ in range(count)]
