"""Made-up web pages whose main text is known, to learn from."""

from __future__ import annotations

from random import Random

#: Stands at the beginning of each block of the main text.
MARK = "\ue000"

#: For each part of a page its usual elements, its usual names and words that are typical of it.
PARTS = {
    "menu": ("nav nav ul div header", "menu nav navbar navigation main-menu topnav site-nav", "Home|About us|Contact|News|Blog|Log in|Accueil|Kontakt|Inicio|Impressum"),
    "header": ("header header div", "header masthead site-header top-bar branding logo banner", "Welcome to our site|Log in|Register|Bienvenue|Willkommen|Bienvenido"),
    "crumbs": ("nav div ol", "breadcrumb breadcrumbs crumbs", "Home|Archive|Category|Startseite|Accueil"),
    "ad": ("div div aside section", "ad ads advert advertisement banner sponsored promo ad-slot promotion", "Advertisement|Sponsored|Buy now|Anzeige|Publicité|Publicidad"),
    "side": ("aside aside div section", "sidebar side secondary widget related recent-posts trending popular more-stories", "Related articles|Most read|Recent posts|Tags|Archives|Mehr zum Thema|Articles liés|Lo más leído"),
    "notice": ("div div section dialog", "notice cookie cookie-banner consent gdpr alert popup modal paywall disclaimer", "We use cookies to improve your experience.|Accept all|Subscribe to continue reading|Wir verwenden Cookies|Nous utilisons des cookies|Usamos cookies"),
    "form": ("form", "search subscribe newsletter login signup contact-form", "Your email|Subscribe|Search|Send|Password|Suchen|Rechercher|Buscar"),
    "comments": ("section div ol ul", "comments comment-list responses discussion replies reader-comments comment-section", "3 comments|Reply|Leave a comment|Kommentare|Commentaires|Comentarios|Antworten|Répondre"),
    "share": ("div ul", "share social sharing share-buttons follow post-meta", "Share|Tweet|Facebook|Print|E-mail|Teilen|Partager|Compartir"),
    "footer": ("footer footer div", "footer site-footer bottom copyright legal colophon page-footer", "© 2024 All rights reserved|Privacy policy|Terms of use|Datenschutz|Mentions légales|Aviso legal|&copy; &middot;"),
    "article": ("article article main div div section td", "article content post entry entry-content story article-body main main-content post-body text blog-post", ""),
}
#: What some texts have between or behind all of their words.
_JUNK = ("", " |", " -", "***", "###", "%%%", " 12", "$", "&amp;&amp;", " /")
_SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve sch ein ung que aux ión mente é è ü ñ".split()


def _prose(rng: Random, most: int) -> str:
    """Sentences of random syllables with about ``most`` words or far fewer."""
    words, begin = [], True
    junk = rng.choice(_JUNK) if rng.random() < 0.1 else ""
    for _ in range(max(1, int(most * rng.random() ** 2))):
        word = "".join(rng.choice(_SYLLABLES) for _ in range(rng.choice((1, 1, 2, 2, 3, 4))))
        stop = rng.random() < 0.1
        after = "." if stop else rng.choice(("", "", "", "", "", ",", " &amp;"))
        words.append((word.capitalize() if begin else word) + after + junk)
        begin = stop
    return " ".join(words).rstrip(",") + rng.choice((".", ".", ".", "!", ""))


def _element(rng: Random, part: str, named: float, inner: str) -> str:
    tags, names, _ = PARTS[part]
    tag, attributes = rng.choice(tags.split()), ""
    if rng.random() > named and part != "form":
        tag = rng.choice((tag, "div"))
        attributes = rng.choice(("", ' class="c%d"' % rng.randrange(99), ' class="row"'))
    elif tag in ("div", "section", "td", "ul", "ol") or rng.random() < 0.5:
        attributes = f' {rng.choice(("class", "class", "id"))}="{rng.choice(names.split())}{rng.choice(("", "", " box", " clearfix", "-1"))}"'
    if tag in ("ul", "ol") and "<li" not in inner:
        tag = "div"
    if tag == "td":
        return f"<table><tr><td{attributes}>{inner}</td></tr></table>"
    return f"<{tag}{attributes}>{inner}</{tag}>"


def _links(rng: Random, part: str, most: int) -> str:
    typical = PARTS[part][2].split("|")
    texts = [rng.choice(typical) if rng.random() < 0.5 else _prose(rng, 6).rstrip(".") for _ in range(rng.randrange(1, most))]
    links = [f'<a href="/{i}">{t}</a>' for i, t in enumerate(texts)]
    return "<ul><li>" + "</li><li>".join(links) + "</li></ul>" if rng.random() < 0.7 else " | ".join(links)


def _clutter(rng: Random, part: str, named: float) -> str:
    """One part that isn't main text."""
    typical = rng.choice(PARTS[part][2].split("|"))
    text = rng.choice((typical, _prose(rng, 40), f"{typical} {_prose(rng, 25)}"))
    if part in ("menu", "crumbs", "share"):
        inner = _links(rng, part, 12)
    elif part == "form":
        inner = f'<label>{typical}</label><input name="q"><button>{rng.choice(PARTS[part][2].split("|"))}</button>'
        inner = (f"<p>{text}</p>" if rng.random() < 0.5 else "") + inner
    elif part == "comments":
        inner = f"<h3>{typical}</h3>"
        for _ in range(rng.randrange(1, 6)):
            tag = rng.choice(("div", "li", "article"))
            inner += f'<{tag} class="comment"><p>{_prose(rng, 3)}</p><p>{_prose(rng, 60)}</p><a href="#">{typical}</a></{tag}>'
    elif part == "side" and rng.random() < 0.7:
        inner = f"<h3>{typical}</h3>" + _links(rng, part, 8) + (f"<p>{_prose(rng, 30)}</p>" if rng.random() < 0.5 else "")
    else:
        inner = text if rng.random() < 0.5 else f"<p>{text}</p>"
        inner += _links(rng, part, 6) if rng.random() < 0.3 else ""
    return _element(rng, part, named, inner)


def _article(rng: Random, named: float) -> str:
    out = []
    if rng.random() < 0.85:
        title = f"<h1>{MARK}{_prose(rng, 14)}</h1>"
        out.append(f"<header>{title}</header>" if rng.random() < 0.15 else title)
    style = rng.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p>{}", "<div>{}</div>", "<p><b>{}<br>"))
    for _ in range(int(1 + 24 * rng.random() ** 2)):
        text = MARK + _prose(rng, rng.choice((4, 30, 120) * 8 + (2000,)))
        if rng.random() < 0.1:
            text += f' <a href="/x">{_prose(rng, 5)}</a> {_prose(rng, 9)}'
        kind = rng.random()
        if kind < 0.06:
            text = f"<h2>{text}</h2>"
        elif kind < 0.12:
            items = [MARK + _prose(rng, 12) for _ in range(rng.randrange(1, 6))]
            text = "<ul><li>" + rng.choice(("</li><li>", "<li>")).join(items) + "</ul>"
        elif kind < 0.15:
            text = f"<blockquote><p>{text}</p></blockquote>"
        elif kind < 0.17:
            text = f"<table><tr><td>{text}</td><td>{MARK}{_prose(rng, 4)}</td></tr></table>"
        elif kind < 0.19:
            text = f"<figure><img src=x><figcaption>{text}</figcaption></figure>"
        else:
            text = rng.choice((style, style, style, "<p>{}</p>")).format(text)
        out.append(text)
        if rng.random() < 0.03:
            out.append(_clutter(rng, rng.choice(("ad", "share", "side", "form", "notice")), 1))
    if rng.random() < 0.1:
        out.append(_clutter(rng, "comments", 1))
    return _element(rng, "article", named, "".join(out))


def made_up_page(rng: Random) -> str:
    """A page with an article and what usually surrounds one; some have few telling names."""
    named = rng.choice((1, 1, 1, 0.9, 0.5))

    def some(*parts: str) -> list[str]:
        return [_clutter(rng, p, named) for p in parts if rng.random() < 0.5]

    middle = [*some("crumbs", "ad", "notice"), _article(rng, named), *some("share", "comments", "ad")]
    side = some("side", "side", "ad", "form")
    middle = side + middle if rng.random() < 0.3 else middle + side
    if rng.random() < 0.4:
        middle = [rng.choice(("<main>{}</main>", '<div id="content">{}</div>', '<div class="container">{}</div>')).format("".join(middle))]
    top = some("notice", "header", "menu", "menu", "form", "ad")
    body = "".join(top + middle + some("side", "form", "notice", "footer", "footer"))
    return "<html><head><title>x</title></head><body>" + rng.choice(("{}", '<div class="wrapper">{}</div>', '<div id="page">{}</div>')).format(body)
