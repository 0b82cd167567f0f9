"""Generate labelled synthetic training pages by placing real paragraphs in random layouts.

Crawled pages have no main text labels, so these pages supply them. Layouts range from semantic
markup through descriptive class names to plain `div`s, where a block can only be classified from
context. Main text also appears under misleading names, so the model cannot rely on a hint alone.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from emberline.llm.extraction.leaves import ROLE_WORDS, Leaf, find_leaves

# A private-use character that marks main text until the page has been parsed into leaves.
_MAIN_TEXT_MARKER = chr(0xE000)
# Placeholder for any topic word that downgrades a class name or id to a role hint.
_TOPIC_PLACEHOLDER = "anything"

_SEMANTIC_TAGS = {
    "article": "article",
    "main": "main",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}

# Typical boilerplate phrases for each role.
_BOILERPLATE_TEXT = {
    "menu": ["Home", "About us", "Contact", "News", "Log in", "Products", "Next page"],
    "footer": [
        "© All rights reserved.",
        "Privacy policy | Terms of use",
        "Copyright and imprint",
    ],
    "sidebar": [
        "Related articles",
        "Most read",
        "You may also like",
        "Archives",
        "Categories",
    ],
    "notice": [
        "We use cookies to improve your experience.",
        "Please enable JavaScript.",
    ],
    "advert": ["Advertisement", "Sponsored content", "Buy now and save 20%!"],
    "form": [
        "Subscribe to our newsletter",
        "Your e-mail address",
        "Search",
        "Submit",
        "Accept",
    ],
    "comments": ["Comments", "Leave a reply", "Reader comments", "3 responses"],
    "sharing": ["Share this article", "Print", "Follow us"],
}


def generate_synthetic_page(
    paragraphs: Sequence[str], rng: Random
) -> tuple[list[Leaf], list[bool]]:
    """Generate a random page and return its leaves and their labels (True for main text)."""
    leaves = find_leaves(_Layout(paragraphs, rng).page())
    labels = [_MAIN_TEXT_MARKER in leaf.text for leaf in leaves]
    for leaf in leaves:
        leaf.text = leaf.text.replace(_MAIN_TEXT_MARKER, "") or "-"
    return leaves, labels


def _wrap_in_divs(inner_html: str, depth: int) -> str:
    return "<div>" * depth + inner_html + "</div>" * depth


class _Layout:
    """HTML generator for a single page with a randomly chosen markup style."""

    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self._paragraphs = paragraphs
        self._rng = rng
        self._is_in_article = False
        self._semantic_share = rng.choice([0.0, 0.5, 1.0, 1.0])
        self._named_share = rng.choice([0.0, 0.7, 1.0, 1.0, 1.0])
        # Page builders wrap each paragraph in its own container divs.
        self._paragraph_boxes = (
            rng.choice([0, 0, 0, 0, 1, 2, 3]) if self._named_share == 1 else 0
        )

    def page(self) -> str:
        """Generate the HTML for the full page."""
        column = self._some(0.15, self._menu, self._advert, self._notice)
        self._is_in_article = True
        column += self._article() if self._chance(0.95) else ""
        self._is_in_article = False
        column += self._some(
            0.3, self._sharing, self._advert, self._sidebar, self._comments
        )
        if self._chance(0.4):
            column = self._part("main", column)
        left = self._some(0.2, self._sidebar, self._menu)
        right = self._some(0.3, self._sidebar)
        middle = left + column + right
        if self._named_share == 1 and self._chance(0.12):
            middle = f'<div class="content-sidebar-wrap">{middle}</div>'
        top = self._some(0.5, self._notice, self._header, self._menu, self._advert)
        bottom = self._some(0.2, self._form, self._advert, self._hidden, self._comments)
        bottom += self._some(0.8, self._footer) + self._some(0.15, self._notice)
        if self._chance(0.12):
            return f"<table><tr><td>{top}<tr><td>{left}<td>{column}<td>{right}<tr><td>{bottom}"
        html = self._nested(top + self._nested(middle) + bottom)
        if self._named_share == 1 and self._chance(0.15):
            # A page-level wrapper carries no signal about the role of the blocks inside it.
            name = self._rng.choice(
                ["menu-closed", "sidebar-right", "modal-open", "ads-enabled"]
            )
            return self._rng.choice(
                [f"<form>{html}</form>", f'<div class="{name}">{html}</div>']
            )
        return html

    def _article(self) -> str:
        title = (
            f"<h1>{_MAIN_TEXT_MARKER}{self._words(12)}</h1>"
            if self._chance(0.85)
            else ""
        )
        if title and self._chance(0.3 * self._semantic_share):
            title = f"<header>{title}</header>"
        elif title and self._chance(0.15 * self._named_share):
            title = f'<div class="page-header">{title}</div>'
        body = self._some(0.3, self._insert) + self._paragraph()
        for _ in range(self._rng.choice([0, 1, 2, 3, 5, 8, 14])):
            body += self._paragraph() if self._chance(0.75) else self._insert()
        fallback_role = "article" if self._paragraph_boxes else None
        role = self._rng.choice(
            ["article", "article", "article", "main", "main", fallback_role]
        )
        if self._chance(0.6 if role and self._named_share == 1 else 0.1):
            body += "".join(self._section() for _ in range(self._rng.randint(1, 4)))
            body += self._some(0.3, self._paragraph)
        if self._chance(0.25):
            body = self._rng.choice(
                [self._part("main", body), f"<section>{body}</section>"]
            )
        if self._named_share == 1:
            body += self._some(
                0.2, self._sidebar, self._sharing, self._footer, self._comments
            )
        if self._named_share == 1 and self._chance(0.15):
            return self._part("main", title + self._part("article", body))
        return self._part(role, title + body) if role else self._nested(title + body)

    def _section(self) -> str:
        """Generate a titled article section whose id contains a misleading role keyword."""
        role = self._rng.choice([*ROLE_WORDS])
        text = self._paragraph() + self._some(
            0.3, self._paragraph, self._insert, self._paragraph
        )
        title = self._block(
            _MAIN_TEXT_MARKER + self._words(self._rng.choice([3, 8])),
            "h2",
            "h2",
            "h3",
            "h4",
        )
        tag = self._rng.choice(["section", "div"])
        return f'<{tag} id="{role}-{_TOPIC_PLACEHOLDER}">{title}{text}</{tag}>'

    def _paragraph(self) -> str:
        text = self._words(self._rng.choice([3, 40, 400, 400, 400, 400]))
        link = f" {self._link(4)} " if self._chance(0.2) else ""
        tag = "p" if self._chance(0.9) else "div"
        return _wrap_in_divs(
            f"<{tag}>{_MAIN_TEXT_MARKER}{text}{link}</{tag}>", self._paragraph_boxes
        )

    def _insert(self) -> str:
        """Generate content or boilerplate to place between an article's paragraphs.

        Boilerplate is only used when it is marked up, as it is otherwise indistinguishable.
        """
        if self._named_share == 1 and self._chance(0.5):
            builders = [
                self._advert,
                self._sidebar,
                self._form,
                self._notice,
                self._hidden,
            ]
            return self._rng.choice(
                [*builders, self._advert, self._menu, self._sharing]
            )()
        template, tag, max_words = self._rng.choice(
            [
                ("{}", self._rng.choice(["h2", "h3", "h4", "h5", "h6"]), 8),
                ("{}", self._rng.choice(["blockquote", "pre"]), 60),
                ("<blockquote>{}</blockquote>", "p", 60),
                ("<figure>{}</figure>", "figcaption", 12),
                ("<ul>{}{}{}</ul>", "li", 20),
                ("<ol>{}{}</ol>", "li", 20),
                ("<dl>{}{}</dl>", self._rng.choice(["dt", "dd"]), 12),
                ("<table><tbody><tr>{}{}</tr><tr>{}{}</tr></tbody></table>", "td", 4),
                ("<table><tr>{}{}</tr></table>", self._rng.choice(["th", "td"]), 4),
            ]
        )
        return template.format(
            *(
                f"<{tag}>{_MAIN_TEXT_MARKER}{self._words(max_words)}</{tag}>"
                for _ in range(4)
            )
        )

    def _menu(self) -> str:
        return self._part("menu", self._links("menu", 2))

    def _sharing(self) -> str:
        return self._part("sharing", self._links("sharing", 2))

    def _header(self) -> str:
        site_name = self._block(self._words(5), "h1", "div", "p", "span")
        return self._part("header", site_name + self._some(0.5, self._menu))

    def _footer(self) -> str:
        links = self._links("menu", 3) if self._chance(0.3) else ""
        return self._part(
            "footer", links + self._block(self._say("footer", 30), "p", "span")
        )

    def _sidebar(self) -> str:
        heading = self._block(self._say("sidebar", 3), "h2", "h3", "h4") * self._chance(
            0.7
        )
        teaser = self._block(self._words(60), "p", "span")
        if self._chance(0.2 * self._semantic_share):
            teaser = f"<article><h3>{self._link(8)}</h3>{teaser}</article>"
        links = self._links("sidebar", 9)
        return self._part(
            "sidebar", heading + self._rng.choice([links, teaser, teaser + links])
        )

    def _notice(self) -> str:
        button = f"<button>{self._say('form', 2)}</button>" * self._chance(0.4)
        return self._part(
            "notice", self._block(self._say("notice", 50), "p", "span") + button
        )

    def _advert(self) -> str:
        return self._part(
            "advert", self._block(self._say("advert", 40), "a", "p", "span")
        )

    def _form(self) -> str:
        prompt = self._block(self._say("form", 20), "label", "p", "h3", "span")
        return f"<form>{prompt}<input><button>{self._say('form', 2)}</button></form>"

    def _hidden(self) -> str:
        return f"<div hidden>{self._block(self._words(60), 'p', 'span')}</div>"

    def _comments(self) -> str:
        thread = self._block(self._say("comments", 3), "h2", "h3") * self._chance(0.7)
        has_authors = self._named_share < 1 or self._chance(0.6)
        templates = [
            "<div>{}</div>",
            "<ol><li>{}</li></ol>",
            self._part("comments", "{}"),
        ]
        if self._named_share == 1:
            templates += ["<article>{}</article>", "{}"]
        template = self._rng.choice(templates)
        for _ in range(self._rng.choice([1, 1, 2, 3, 4, 10])):
            author = f"<div>{self._link(2)} {self._words(3)}</div>" * has_authors
            thread += template.format(
                f"{author}<p>{self._words(self._rng.choice([30, 200]))}</p>"
            )
        return self._part("comments", thread)

    def _part(self, role: str, inner_html: str) -> str:
        """Wrap HTML in a container whose role is given by a semantic tag, a class, or not at all."""
        if role in _SEMANTIC_TAGS and self._chance(self._semantic_share):
            return f"<{_SEMANTIC_TAGS[role]}>{self._nested(inner_html)}</{_SEMANTIC_TAGS[role]}>"
        class_name = (
            ROLE_WORDS[role].split()[0] if self._chance(self._named_share) else ""
        )
        if class_name and self._chance(0.15):
            class_name = self._rng.choice(
                [f"post-{class_name}", f"{class_name}-content"]
            )
        elif (
            class_name
            and not self._passes_for_a_section(inner_html)
            and self._chance(0.3)
        ):
            class_name = f"{class_name}-{_TOPIC_PLACEHOLDER}"
        elif class_name and self._chance(0.1):
            inner_html = f'<div class="content">{inner_html}</div>'
        tag = self._rng.choice(["div", "div", "div", "section", "td"])
        container = f'<{tag} class="{class_name}">{self._nested(inner_html)}</{tag}>'
        return f"<table><tr>{container}</tr></table>" if tag == "td" else container

    def _passes_for_a_section(self, inner_html: str) -> bool:
        """Return whether only an unambiguous class name could distinguish this from the article."""
        return self._is_in_article and "<h" in inner_html and "<a>" not in inner_html

    def _nested(self, inner_html: str) -> str:
        return _wrap_in_divs(inner_html, self._rng.choice([0, 0, 0, 0, 1, 2]))

    def _links(self, role: str, max_words: int) -> str:
        count = self._rng.choice([1, 2, 3, 5, 9])
        links = [f"<a>{self._say(role, max_words)}</a>" for _ in range(count)]
        if self._chance(0.3):
            return self._block(
                self._rng.choice([" ", " | "]).join(links), "div", "p", "span"
            )
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _link(self, max_words: int) -> str:
        return f"<a>{self._words(max_words)}</a>"

    def _block(self, text: str, *tags: str) -> str:
        tag = self._rng.choice(tags)
        return f"<{tag}>{text}</{tag}>"

    def _say(self, role: str, max_words: int) -> str:
        return (
            self._rng.choice(_BOILERPLATE_TEXT[role])
            if self._chance(0.3)
            else self._words(max_words)
        )

    def _words(self, max_words: int) -> str:
        count = self._rng.randint(max(1, max_words // 4), max_words)
        return escape(
            " ".join(self._rng.choice(self._paragraphs).split(" ", count)[:count])
        )

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._rng.random() < probability
