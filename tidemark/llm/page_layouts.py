"""Labelled pages for training a block labeller: common layouts filled with invented words.

The main text of each page starts its blocks with ``MAIN``, other blocks don't.
Containers, their names and their order vary, so that a model has to read a
block's surroundings and not one tag.
"""

from __future__ import annotations

import random

MAIN = "\x01"

#: Frequent words of English, German, French and Spanish, which running text is full of.
_COMMON = tuple(words.split() for words in (
    "the of and to a in is that it was for on are as with they at be this have from or had by but not what all were we when "
    "there an which she how their if will other about out many then them these so some would into has two more could than first "
    "been who its now my i you he one only over after before because also where most years last while until each",
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach "
    "wird bei einer um am sind noch wie einem über so zum war haben nur oder aber vor zur bis mehr durch man wer jetzt",
    "le la les de des du un une et est dans pas pour que qui sur avec au par plus ne se ce il elle son sa ses mais ou nous vous "
    "sont été cette tout comme fait être",
    "el la los las de del un una y en que es por con para no se lo su sus al como más pero o si este esta son fue entre cuando "
    "muy sin sobre también ha"))
_SYLLABLES = "ba co de fi gu ha je ki lo mu na pe ri so tu va we xi yo za er in on an the st tion ment que der".split()
#: Container variants and typical words of each kind of block outside the main text.
_PARTS = {
    "header": (("header", "div class=header", "div id=masthead", "div class='site-header top'", "div role=banner"),
               "welcome to our site official home of news search log in sign up the page my blog a about daily media site"),
    "menu": (("nav", "div class=menu", "div id=navbar", "ul class=nav", "div class='breadcrumb'", "div role=navigation", "div class=main-menu"),
             "home about contact products services blog archive next previous topics sports world business start links pictures guestbook faq shop kontakt startseite impressum"),
    "notice": (("div class=cookie-notice", "div id=cookie-banner", "div class=notice", "div class='consent popup'", "div role=alert", "section class=gdpr"),
               "we use cookies to improve your experience accept all settings learn more by continuing you agree this website uses policy ok by using it"),
    "advert": (("div class=ad", "div class=advert", "ins class=ads", "div id=sponsored", "aside class=promo", "div class='banner ad-slot'", "div class=advertisement"),
               "sponsored buy now offer save free shipping click here today deal advertisement: advertisement anzeige % on all"),
    "sidebar": (("aside", "div class=sidebar", "div id=sidebar", "div class=widget", "div class='related-posts'", "section class=related", "div role=complementary"),
                "related popular recent posts tags categories trending more stories read also follow us you may like latest articles"),
    "form": (("form", "form class=newsletter", "form id=login", "div class=subscribe", "form class=search"),
             "subscribe to our newsletter email address password submit remember me search name get sign up for free never miss a story user log in"),
    "comments": (("section class=comments", "div id=comments", "ol class=comment-list", "div class='comment reply'", "section id=disqus", "div class=responses"),
                 "comments reply says ago report like posted by guest thanks great post i agree"),
    "share": (("div class=share", "ul class=social", "div class='share-buttons'"), "share tweet email print facebook copy link"),
    "footer": (("footer", "div class=footer", "div id=footer", "div role=contentinfo", "div class='site-footer bottom'"),
               "copyright © all rights reserved privacy policy terms of use imprint contact sitemap powered by wordpress proudly built with media © impressum datenschutz back to the main page top"),
}
_MAIN_PARTS = ("article", "article", "article", "article", "main", "main", "div class=content", "div id=content", "div class=article-body", "section class=post", "div class=entry-content",
               "div role=main", "div id=story", "div", "main class=page", "div class='post text'", "td", "section")


def _words(rng: random.Random, n: int, common: list[str] | None = None) -> str:
    """Invented words, about half of them replaced by ``common`` ones if given."""
    text = " ".join(rng.choice(common) if common and rng.random() < 0.5 else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
                    for _ in range(n))
    return text[:1].upper() + text[1:] + rng.choice((".", ".", "", "!"))


def _name(rng: random.Random) -> str:
    """A class name that says nothing, made of syllables or as style tools generate them."""
    if rng.random() < 0.5:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
    return rng.choice(("css-", "sc-", "_", "")) + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=rng.randint(3, 7)))


def _unnamed(rng: random.Random) -> str:
    """An element whose name says nothing about its content."""
    return rng.choice(("div", "div", f"div class={_name(rng)}", f"div class={_name(rng)}", f"div id={_name(rng)}", "section"))


def _wrap(opening: str, inner: str) -> str:
    return f"<{opening}>{inner}</{opening.split()[0]}>"


def _around(rng: random.Random, kind: str, named: bool = False) -> str:
    openings, typical = _PARTS[kind]
    opening, known = rng.choice(openings), typical.split()
    if unnamed := rng.random() < 0.3 and kind != "comments" and not named:
        opening = _unnamed(rng)

    def line(longest: int) -> str:
        if not unnamed and rng.random() < 0.5:
            return _words(rng, rng.randint(1, longest))
        return " ".join(rng.choices(known, k=rng.randint(1, min(longest, 8))))

    if kind in ("menu", "share") or kind in ("sidebar", "footer", "header") and rng.random() < 0.5:
        if rng.random() < 0.25:
            return _wrap(opening, rng.choice((" ", " | ", "<br>")).join(f"<a href=#>{line(2)}</a>" for _ in range(rng.randint(1, 7))))
        items = "".join(f"<li><a href=#>{line(4)}</a></li>" for _ in range(rng.randint(1, 9)))
        return _wrap(opening, items if opening.startswith(("ul", "ol")) else f"<ul>{items}</ul>")
    if kind == "comments":
        tag = "li" if opening.startswith("ol") else rng.choice(("p", "div class=comment", "div", "article class=comment"))
        return _wrap(opening, "".join(_wrap(tag, line(40)) for _ in range(rng.randint(1, 6))))
    if kind == "header" and rng.random() < 0.5:
        name = _words(rng, rng.randint(1, 4))
        title = _wrap(rng.choice(("h1", "div", "p", "h1 class=site-title", "div class=logo")), rng.choice((name, f"<a href=/>{name}</a>")))
        return _wrap(opening, title + (f"<p class=site-description>{line(6)}</p>" if rng.random() < 0.3 else ""))
    if rng.random() < 0.5:
        return _wrap(opening, line(16))
    return _wrap(opening, "".join(_wrap(rng.choice(("p", "div", "span", "h3", "label")), line(16)) for _ in range(rng.randint(1, 4))))


def _main(rng: random.Random) -> str:
    common = rng.choice((None, *_COMMON, _COMMON[0], _COMMON[0]))
    heading = rng.choice(("h1", "h1", "h1", "h2", "h2 class=title"))
    title = _wrap(heading, f"{MAIN}{_words(rng, rng.randint(1, 12), common)}") if rng.random() < 0.75 else ""
    if title and rng.random() < 0.1:
        title = f"<header>{title}</header>"
    apart = rng.random() < 0.15         # the title stands before the container of the text
    out = [] if apart else [title]
    openings = [rng.choice(_MAIN_PARTS) if rng.random() < 0.75 else _unnamed(rng) for _ in range(rng.choice((0, 1, 1, 1, 1, 2, 3)))]
    bare = not any(o.startswith(("article", "main")) for o in openings)
    for _ in range(rng.choice((1, 1, 2, 3, 5, 8, 14))):
        shape = rng.random()
        if rng.random() < 0.12:         # the text may speak of anything, shout and repeat itself
            known = _PARTS[rng.choice(tuple(_PARTS))][1].split()
            some = f"{MAIN}{' '.join(rng.choices(known, k=rng.randint(1, 9)))}" if rng.random() < 0.7 else f"{MAIN}{_words(rng, 2, common)}"
            if rng.random() < 0.2:
                some = some.upper().replace(" ", "!! ")
            if not bare:
                out.append(f"<p>{some}</p>" * rng.choice((1, 1, 1, 2, 30)))
        n = rng.choice((1, 3, 8, 20, 50, 100))
        if shape < 0.75:
            out.append(f"<p>{MAIN}{_words(rng, n, common)} " + rng.choice(("", "<b>so</b>", f"<a href=#>{_words(rng, 2)}</a>", "<br>")) + "</p>")
        elif shape < 0.83:
            out.append(f"<h2>{MAIN}{_words(rng, rng.randint(1, 8), common)}</h2>")
        elif shape < 0.9:
            out.append("<ul>" + "".join(f"<li>{MAIN}{_words(rng, rng.randint(1, 20), common)}</li>" for _ in range(rng.randint(1, 5))) + "</ul>")
        elif shape < 0.94:
            out.append(f"<blockquote>{MAIN}{_words(rng, n, common)}</blockquote>")
        elif shape < 0.97:
            out.append("<table><tr>" + "".join(f"<td>{MAIN}{_words(rng, 3)}</td>" for _ in range(3)) + "</tr></table>")
        else:
            out.append(f"<pre>{MAIN}{_words(rng, n, common)}</pre>")
        if rng.random() < 0.07:
            out.append(_around(rng, rng.choice(("advert", "share", "form", "notice", "sidebar")), named=True))
    body = "".join(out)
    for opening in openings:
        body = _wrap(opening, body) if opening != "td" else f"<table><tr><td>{body}</td></tr></table>"
    return title + body if apart else body


def labelled_page(seed: int) -> str:
    """A page whose main blocks start with ``MAIN``; the same for the same seed."""
    rng = random.Random(seed)
    before = [k for k in ("notice", "header", "menu", "menu", "advert", "sidebar", "form") if rng.random() < 0.45]
    after = [k for k in ("share", "advert", "comments", "comments", "sidebar", "form", "notice", "footer", "footer") if rng.random() < 0.45]
    if rng.random() < 0.3:
        rng.shuffle(before)
    body = "".join([*(_around(rng, k) for k in before), _main(rng) if rng.random() < 0.97 else "", *(_around(rng, k) for k in after)])
    if rng.random() < 0.15:
        for tag in ("p", "h1", "h2", "li", "div"):
            body = body.replace(f"<{tag}>", f"<{tag} class={_name(rng)}>")
    return f"<html><body>{_wrap(rng.choice(('div id=page', 'div class=wrapper')), body) if rng.random() < 0.4 else body}</body></html>"
