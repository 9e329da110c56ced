"""Generate labelled training pages by embedding corpus passages in common web page layouts.

A layout identifies its sections by semantic tags, by class names, or not at all. In the last case
only links, wording and neighbouring blocks distinguish the article from boilerplate. As on real
sites, names can also be misleading: keywords that usually indicate boilerplate may appear on the
article element, its ancestors and its descendants.
"""

import random
from collections.abc import Sequence
from html import escape
from string import ascii_lowercase

from themeloom.llm.html_blocks import LABEL_ATTRIBUTE, ROLE_WORDS

# Semantic tags and common class names for each page section.
PART_NAMES = {
    "header": ("header", "header masthead site-header topbar"),
    "menu": ("nav", "breadcrumbs main-menu menu nav navbar pagination"),
    "notice": ("aside dialog div", "alert banner consent cookie-banner modal notice"),
    "advert": ("aside div", "ad ad-slot ads advertisement promo sponsored"),
    "form": ("form", "login newsletter search-form signup subscribe"),
    "sidebar": ("aside", "rail related-posts sidebar trending widget"),
    "sharing": ("aside div footer", "related share-tools social tags"),
    "comments": ("div section", "comment-list comments discussion replies"),
    "comment": ("article div li", "comment comment-body item reply"),
    "footer": ("footer", "copyright footer legal page-footer"),
    "main": (
        "main",
        "container content content-sidebar-wrap has-sidebar main page wrapper",
    ),
    "article": (
        "article article main",
        "article-body content entry-content post story text",
    ),
}
# Typical boilerplate text for each page section.
PART_PHRASES = {
    "menu": (
        "About",
        "Blog",
        "Contact us",
        "Help",
        "Home",
        "Log in",
        "News",
        "Next",
        "Shop",
    ),
    "notice": (
        "We use cookies to improve your experience. By continuing you accept our cookie policy.",
        "This site uses cookies.",
        "Please enable JavaScript to view this page.",
    ),
    "advert": (
        "Advertisement",
        "Buy now and save 50%!",
        "Sponsored",
        "Try it free today",
    ),
    "form": (
        "Email address",
        "Search",
        "Sign up for our newsletter",
        "Submit",
        "Subscribe",
    ),
    "sidebar": ("Archives", "Most popular", "Related articles", "You may also like"),
    "sharing": ("Follow us", "Read more", "Share this article", "Tags:"),
    "comments": ("12 comments", "Comments", "Leave a reply", "What readers say"),
    "comment": ("2 days ago", "Anonymous says:", "Posted by guest", "Reply"),
    "footer": ("© 2024 All rights reserved.", "Privacy policy", "Terms of use"),
}

_PLAIN_CONTAINERS = "div div div div div section table>tr>td td"
_LANDMARKS = {"article", "aside", "dialog", "footer", "form", "header", "main", "nav"}
_AMBIGUOUS_ROLE_WORDS = " ".join(
    words for role, words in ROLE_WORDS.items() if role != "story"
).split()


class _LayoutGenerator:
    def __init__(self, passages: Sequence[str], rng: random.Random):
        self.passages, self.rng = passages, rng
        self.naming = rng.choice(["tags", "tags", "classes", "classes", "none"])
        self.misleading = rng.random() < 0.5

    def sometimes(self, probability: float, markup: str) -> str:
        return markup if self.rng.random() < probability else ""

    def several(self, make_markup, min_count: int, max_count: int) -> str:
        return "".join(
            make_markup() for _ in range(self.rng.randint(min_count, max_count))
        )

    def words(self, max_words: int) -> str:
        count = self.rng.randint(1, max_words)
        return escape(
            " ".join(self.rng.choice(self.passages).split(maxsplit=count)[:count])
        )

    def compound(self, templates: str, keyword: str | None = None) -> str:
        """Build a class name or id from a keyword (ambiguous by default) and a random token."""
        token = "".join(self.rng.choices(ascii_lowercase, k=6))
        return self.rng.choice(templates.split()).format(
            keyword or self.rng.choice(_AMBIGUOUS_ROLE_WORDS), token
        )

    def wrapped(self, probability: float, content: str) -> str:
        """In misleading layouts, randomly wrap the content in a boilerplate-like container."""
        if not self.misleading or self.rng.random() >= probability:
            return content
        class_name = self.compound("{1}-{0} {0}-{1} {1}-{0}-container {0}-wrapper {0}")
        return self.element(
            "div div div>div form section", content, f' class="{class_name}"'
        )

    def phrase(self, part: str, max_words: int) -> str:
        return self.sometimes(0.5, self.rng.choice(PART_PHRASES[part])) or self.words(
            max_words
        )

    def element(self, tag_choices: str, content: str, attributes: str = "") -> str:
        """Wrap the content in a randomly chosen tag or nested tag path, such as ``ul>li``."""
        for tag in reversed(self.rng.choice(tag_choices.split()).split(">")):
            content = f"<{tag}{attributes}>{content}</{tag}>"
            attributes = ""
        return content

    def part(self, name: str, content: str, label: int | None = 0) -> str:
        tags, classes = PART_NAMES[name]
        tag = self.rng.choice(
            (tags if self.naming == "tags" else _PLAIN_CONTAINERS).split()
        )
        attributes = "" if label is None else f' {LABEL_ATTRIBUTE}="{label}"'
        class_names = [self.sometimes(0.2, self.compound("{1}"))]
        if self.naming != "none" and (tag not in _LANDMARKS or self.rng.random() < 0.3):
            base_class = self.rng.choice(classes.split())
            class_names.append(
                self.sometimes(0.25, self.compound("{1}-{0} {0}-{1}", base_class))
                or base_class
            )
        if self.misleading and name in ("article", "main"):
            class_names.append(
                self.sometimes(0.3, self.compound("{1}-{0} {1}-{0} {0}-{1} {0}"))
            )
        if any(class_names):
            attributes += f' class="{" ".join(class_names)}"'
        inner_attributes = self.sometimes(
            0.3 * (self.naming != "none"), ' class="content"'
        )
        content = (
            self.sometimes(0.2, self.element("div section", content, inner_attributes))
            or content
        )
        return self.element(tag, content, attributes)

    def links(self, max_words: int) -> str:
        as_list = self.rng.random() < 0.6
        item_template = (
            "<li>{}</li>"
            if as_list
            else self.rng.choice(["{} ", "{} | ", "<div>{}</div>"])
        )

        def make_link() -> str:
            return item_template.format(
                self.element("a", self.phrase("menu", max_words))
            )

        return self.element(
            "ol ul" if as_list else "div p span", self.several(make_link, 2, 8)
        )

    def remark(self, part: str, in_article: bool = False) -> str:
        """Generate a text element for a page section.

        Inside an article without semantic tags or classes, only wording identifies boilerplate.
        """
        if self.naming != "none":
            return self.element(
                "article>p div h3 p p p span span ul>li", self.phrase(part, 60)
            )
        text = (
            self.rng.choice(PART_PHRASES[part]) if in_article else self.phrase(part, 20)
        )
        return self.element("div h3 p p span span", text)

    def box(self, part: str, in_article: bool = False) -> str:
        if self.rng.random() < 0.3 and not (in_article and self.naming == "none"):
            return self.part(part, self.words(20 if self.naming == "none" else 60))
        controls = self.sometimes(
            0.3, self.element("a button label", self.phrase("form", 2))
        )
        if part in ("sidebar", "sharing", "footer"):
            controls += self.sometimes(0.6, self.links(8))
        return self.part(
            part, self.several(lambda: self.remark(part, in_article), 1, 2) + controls
        )

    def comments(self) -> str:
        byline_probability = 1 if self.naming == "none" else 0.5

        def make_comment() -> str:
            byline = self.sometimes(
                byline_probability,
                self.element("div h4 p span", self.phrase("comment", 3)),
            )
            return self.part(
                "comment", byline + self.element("blockquote div p p", self.words(80))
            )

        heading = self.sometimes(
            0.5, self.element("div h2 h3", self.phrase("comments", 3))
        )
        return self.part("comments", heading + self.several(make_comment, 1, 5))

    def inline(self) -> str:
        """Generate an inline advert, control or hidden text, or content with a misleading class."""
        if self.misleading and self.rng.random() < 0.6:
            return self.element(
                "a b em span", self.words(4), " class=" + self.compound("{0}-{1}")
            )
        ad_class = self.compound(
            "{0} {0} {1}-{0}", self.rng.choice(ROLE_WORDS["advert"].split())
        )
        markers = (
            f"class={ad_class}",
            f"class={ad_class}",
            "class=" + self.compound("{0}"),
            "hidden",
        )
        attributes = f' {LABEL_ATTRIBUTE}="0" {self.rng.choice(markers)}'
        return self.element("a ins span span", self.phrase("advert", 40), attributes)

    def chapter(self) -> str:
        """Generate an article section with a topic-style id that resembles a boilerplate name."""
        heading = self.sometimes(0.7, self.element("h2 h2 h3", self.words(5)))
        body = self.several(lambda: self.element("p", self.words(150)), 1, 3)
        section_id = self.compound("{0}-{1}")
        if heading and self.rng.random() < 0.3:
            section_id = self.compound(
                "{1}-{0}", self.rng.choice(ROLE_WORDS["furniture"].split())
            )
        tags = "section section div" if heading else "section"
        return self.element(tags, heading + body, f" id={section_id}")

    def passage(self) -> str:
        if self.misleading and self.rng.random() < 0.1:
            return self.chapter()
        draw = self.rng.random()
        if draw < 0.01:
            return self.element(
                "div div>p p", self.words(60), f' {LABEL_ATTRIBUTE}="0" hidden'
            )
        if draw < 0.06:
            part = self.rng.choice(["advert", "form", "notice", "sharing", "sidebar"])
            return self.box(part, in_article=True)
        if draw < 0.12:
            return self.element(
                "ol ul", self.several(lambda: f"<li>{self.words(20)}</li>", 2, 4)
            )
        if draw < 0.15:
            cells = self.several(lambda: self.element("td td th", self.words(5)), 2, 4)
            return self.element("table>tr table>tbody>tr", cells)
        if draw < 0.25:
            return self.element(
                "h2 h2 h3 h4 dl>dt figure>figcaption p>a", self.words(8)
            )
        if draw < 0.3:
            return self.element("div section", self.several(self.passage, 1, 4))
        if draw < 0.32:
            class_name = self.compound("{0} {1}-{0}", "comment")
            code_comment = self.element("span", self.words(8), f' class="{class_name}"')
            return self.element(
                "pre pre>code", f"{self.words(8)} {code_comment} {self.words(8)}"
            )
        text = self.words(150) + self.sometimes(
            0.2, f" <a>{self.words(3)}</a> {self.words(30)}"
        )
        if draw < 0.44:
            text += f" {self.inline()} {self.sometimes(0.7, self.words(40))}"
        return self.element(
            "blockquote blockquote>p dl>dd div div p p p p p p p p pre", text
        )

    def article(self) -> str:
        title = self.sometimes(0.8, self.element("h1 h1 h2", self.words(10)))
        if self.naming != "none":
            title = self.sometimes(0.2, self.part("header", title, label=1)) or title
        body = self.element("div p p p span", self.words(150))
        body += self.several(self.passage, 0, self.rng.choice([0, 3, 10, 10, 20]))
        body = (
            self.sometimes(0.1, self.several(lambda: self.words(150) + "<br>", 1, 9))
            or body
        )
        if self.naming != "none":
            body = self.sometimes(0.15, self.box("advert")) + body
        body = self.sometimes(0.2, self.part("article", body, label=1)) or body
        footer = self.sometimes(0.2, self.box("sharing", in_article=True))
        footer += self.sometimes(0.15, self.comments())
        return self.wrapped(0.3, self.part("article", title + body + footer, label=1))

    def loose_paragraphs(self) -> str:
        """Generate article content without a dedicated container element."""
        label = f' {LABEL_ATTRIBUTE}="1"'
        title = self.sometimes(0.6, self.element("h1", self.words(10), label))
        body = self.several(lambda: self.element("p", self.words(150), label), 1, 8)
        return self.wrapped(0.8, title + body)

    def page(self) -> str:
        article = (
            self.loose_paragraphs() if self.rng.random() < 0.14 else self.article()
        )
        menu = self.sometimes(0.9, self.part("menu", self.links(2)))
        header = self.part(
            "header", self.element("div div>a h1 h1>a p", self.words(4)) + menu
        )
        before = [self.sometimes(0.5, header) or menu]
        after = [self.sometimes(0.3, self.comments())]
        for part in ("notice", "advert", "advert", "sidebar", "form"):
            side = self.rng.choice([before, after])
            side.insert(
                self.rng.randint(0, len(side)), self.sometimes(0.35, self.box(part))
            )
        main = before.pop() + article + after.pop(0)
        main = self.sometimes(0.4, self.part("main", main, label=None)) or main
        page = "".join([*before, self.wrapped(0.15, main), *after])
        page = self.wrapped(0.1, page + self.sometimes(0.85, self.box("footer")))
        page = (
            self.sometimes(
                0.2, self.element("div div div>div form form table>tr", page)
            )
            or page
        )
        return self.sometimes(0.05, article) or page


def generate_example_pages(
    passages: Sequence[str], num_pages: int, seed: int
) -> list[str]:
    """Generate HTML pages with random layouts and elements labelled with ``LABEL_ATTRIBUTE``."""
    rng = random.Random(seed)
    return [_LayoutGenerator(passages, rng).page() for _ in range(num_pages)]
