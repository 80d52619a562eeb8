"""Synthetic labelled pages for training the extractor: known articles rendered in varied layouts.

Each page randomly samples its layout, its boilerplate and its markup style: semantic elements,
descriptive class names, opaque class names or none. Wrappers and sections often have misleading
names, so no tag or name leaks the label. The text is random; the extractor only sees its length
and how it ends.
"""

import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tenantlens.llm.support.frames import Batches, map_batches

# Maps each boilerplate kind to its semantic HTML tag (if any) and its common class or id names.
_BOILERPLATE_ELEMENTS = {
    "menu": ("nav", "nav navbar menu navigation breadcrumb pagination toolbar"),
    "header": (
        "header",
        "header masthead topbar banner branding kopfzeile entete cabecera",
    ),
    "footer": ("footer", "footer copyright colophon legal fusszeile pied"),
    "sidebar": (
        "aside",
        "sidebar widget complementary aside rail author-bio seitenleiste lateral",
    ),
    "notice": (
        "dialog",
        "cookie consent notice alert modal popup gdpr banner hinweis aviso",
    ),
    "advert": (
        "",
        "ad ad ads advert adslot sponsored promo werbung anzeige publicite anuncio",
    ),
    "form": ("form", "newsletter subscribe signup login search form"),
    "comments": (
        "",
        "comments comments discussion replies responses kommentare comentarios",
    ),
    "links": ("aside", "related share social recommended tags popular teaser"),
    "byline": ("footer", "meta byline author date"),
}
# Class names that indicate article content, and generic names that carry no signal.
_ARTICLE_NAMES = (
    "article content entry main post story text body inhalt contenu contenido".split()
)
_NEUTRAL_NAMES = (
    "area block box col container grid inner item layout left list page right row section site slot"
    " top wrap wrapper"
).split()
_STATE_CLASS_TEMPLATES = "has-{} no-{} with-{} tag-{} category-{} {}-open {}-right {}-left {}-enabled {}".split()
_BOILERPLATE_PHRASES = {
    "advert": ("Advertisement", "Sponsored:"),
    "footer": ("©", "All rights reserved."),
    "form": ("Subscribe",),
    "notice": ("We use cookies.",),
}
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_pages(
    spark: SparkSession, count: int = 4_000, first_seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``html`` and ``main_text``, deterministic for the given seeds."""

    def generate_batches(batches: Batches) -> Batches:
        for batch in batches:
            html, texts = zip(*map(generated_page, batch["id"].to_pylist()))
            yield pa.record_batch({"html": html, "main_text": texts})

    seeds_df = spark.range(first_seed, first_seed + count)
    return map_batches(seeds_df, generate_batches, "html string, main_text string")


def generated_page(seed: int) -> tuple[str, str]:
    """Return the HTML and main text of the page generated from ``seed``."""
    generator = _PageGenerator(seed)
    return generator.page(), "\n".join(generator.lines)


class _PageGenerator(random.Random):
    """Generates one page in a randomly sampled style and records its article text in ``lines``."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.lines: list[str] = []
        self._uses_elements = self.choice((0.0, 0.5, 0.9, 1.0))
        self._uses_names = self.choice((0.0, 0.3, 0.9, 1.0))
        self._uses_odd_names = self.choice((0.0, 0.0, 0.8))
        self._scale = self.choice((0.03, 0.15, 0.5, 0.5, 1, 1, 1, 2))
        self._clutter = self.choice((0.0, 0.3, 0.7, 1, 1, 1, 1, 1))
        self._is_flat = self._if(0.1)
        self._paragraph_form = self.choice(
            ["<p>{}</p>"] * 7
            + ["<div>{}</div>", "<div><p>{}</p></div>"]
            + [
                template % self._odd_name()
                for template in ("<p class=%s>{}</p>", "<div class=%s>{}</div>")
            ]
        )

    def page(self) -> str:
        top = self._some(header=0.5, menu=0.8, notice=0.25, advert=0.35, form=0.1)
        middle = self._some(menu=0.15, advert=0.15) + (
            self._article() if self._if(0.93) else ""
        )
        middle += self._some(
            links=0.2, advert=0.15, form=0.1, comments=0.35, sidebar=0.1
        )
        columns = [
            self._wrapped(middle, "main"),
            self._some(sidebar=0.4, menu=0.1, advert=0.1),
        ]
        if self._if(0.3):
            columns.reverse()
        bottom = self._some(footer=0.85, notice=0.15, menu=0.1, advert=0.1)
        if self._if(0.08):
            cells = "".join(f"<td>{column}</td>" for column in columns)
            return f"<table><tr><td>{top}</td></tr><tr>{cells}</tr><tr><td>{bottom}</table>"
        return self._wrapped(
            top + self._wrapped("".join(columns), "div") + bottom, "form"
        )

    def _article(self) -> str:
        name = " ".join(
            [self.choice(_ARTICLE_NAMES), self._misleading_name() * self._if(0.3)]
        )
        if self._if(0.04 if self._clutter else 0.3):
            text = self._line(1, int(200 * self._scale), 0.7)
            text = self.choice(("{}", "{}", "<p>{}</p>")).format(text)
            omit_wrapper = not self._clutter and self._if(0.5)
            return text if omit_wrapper else self._element("article", name, text)
        level = self.choice((1, 1, 1, 1, 1, 1, 2, 2, 3, 0))
        header = f"<h{level}>{self._line(1, 12, 0.2)}</h{level}>" if level else ""
        if self._if(0.25):
            byline = f"<p>{self._words(2, 7)}</p>" * self._if(0.4)
            header = self._element(
                "header", f"{self.choice(_ARTICLE_NAMES)}-header", header + byline
            )
        header += self._some(True, byline=0.15, links=0.05)
        body = self._passage()
        section_tag = self.choice(("", "", "", "section", "section", "div"))
        section_attributes = self.choice(("", f" class={self._odd_name()}"))
        for _ in range(self.choice((0, 0, 1, 2, 4)) * (self._scale > 0.1)):
            body += self._section(section_tag, section_attributes, max(level, 1) + 1)
        body += self._some(True, links=0.1, advert=0.1)
        if self._if(0.35):
            body = self._element("", "-".join(self.sample(_ARTICLE_NAMES, 2)), body)
        footer = self._some(
            True, byline=0.15, links=0.1, sidebar=0.08, form=0.08, comments=0.2
        )
        if self._is_flat:
            return header + body + footer
        if self._if(0.1):
            return header + self._element("article", name, body + footer)
        return self._element("article", name, header + body + footer)

    def _section(self, tag: str, attributes: str, level: int) -> str:
        topic = self.sample([self._furniture_name(), self._word(), self._word()], 2)
        heading = ""
        if tag != "section" or self._if(0.8):
            self.lines.append(" ".join(topic) if self._if(0.6) else self._words(1, 6))
            heading = f"<h{level}>{self.lines[-1]}</h{level}>"
        if tag == "section" and self._if(0.6):
            attributes = f' id="{"-".join(topic)}"'
        inner = heading + self._passage()
        return f"<{tag}{attributes}>{inner}</{tag}>" if tag else inner

    def _passage(self) -> str:
        parts = [self._paragraph()] if self._scale > 0.1 or self._if(0.9) else []
        for _ in range(self.choice((0, 1, 1, 2, 3, 6))):
            if self._if(0.2 * self._clutter):
                parts.append(
                    self._furniture(
                        self.choice([*_BOILERPLATE_ELEMENTS, *["advert"] * 4]), True
                    )
                )
            parts.append(self._paragraph() if self._if(0.7) else self._display())
        return "".join(parts)

    def _paragraph(self) -> str:
        text = self._line(1, max(int(90 * self._scale), 2), 0.85)
        if self._if(0.2):
            link_text, *rest = text.split(" ")
            text = " ".join([f"<a href=/>{link_text}</a>", *rest])
        return self._paragraph_form.format(text)

    def _display(self) -> str:
        """Render a non-paragraph block of article content, such as a list, table or quotation."""

        def render_items(template: str, max_words: int) -> str:
            return self._times(
                1, 4, lambda: template.format(self._line(1, max_words, 0.2))
            )

        def render_table() -> str:
            rows = self._times(
                1, 3, lambda: f"<tr>{render_items(self.choice(cell_templates), 4)}</tr>"
            )
            return f"<table>{rows}</table>"

        cell_templates = ("<td>{}</td>", "<td>{}</td>", "<th>{}</th>")
        tag = self.choice(("ul", "ol"))
        html = self.choice(
            [
                lambda: f"<{tag}>{render_items('<li>{}</li>', 3)}</{tag}>",
                lambda: f"<{tag}>{render_items(self.choice(('<li>{}', '<li><p>{}</p>')), 20)}</{tag}>",
                lambda: f"<{tag}>{render_items('<li><a href=/>{}</a></li>', 6)}</{tag}>",
                lambda: f"<dl>{render_items('<dt>{}</dt>', 3)}{render_items('<dd>{}</dd>', 15)}</dl>",
                lambda: f"<blockquote>{render_items('<p>{}</p>', 30)}</blockquote>",
                lambda: f"<blockquote>{self._line(3, 30, 0.8)}</blockquote>",
                lambda: f"<pre>{self._line(2, 30, 0)}</pre>",
                lambda: f"<figure><figcaption>{self._line(2, 15, 0.5)}</figcaption></figure>",
                render_table,
            ]
        )()
        return self._element("", "", html) if self._if(0.2) else html

    def _some(self, in_article: bool = False, **probabilities: float) -> str:
        kinds = [
            kind
            for kind, prob in probabilities.items()
            if self._if(prob * self._clutter)
        ]
        if self._if(0.3):
            self.shuffle(kinds)
        return "".join(self._furniture(kind, in_article) for kind in kinds)

    def _furniture(self, kind: str, in_article: bool) -> str:
        """Render a boilerplate block.

        With ``in_article``, it needs explicit markup to be distinguishable from the main text.
        """
        tag = _BOILERPLATE_ELEMENTS[kind][0]
        name = self._furniture_name(kind)
        if self._if(0.4):
            extra_names = _NEUTRAL_NAMES + _ARTICLE_NAMES[:6]
            name = self.choice("-_ ").join(
                self.sample([name, self.choice(extra_names)], 2)
            )
        inner = self._furniture_content(kind)
        if kind == "comments" and in_article and self._if(0.3):
            return f"<div id={self._word()}>{inner}</div>"
        if self._is_flat and not in_article and kind in ("menu", "footer"):
            notice = f"<p>{self.choice(_BOILERPLATE_PHRASES['footer'])} {self._words(1, 8)}.</p>"
            return inner if kind == "menu" else self._links(2) * self._if(0.6) + notice
        if "<" not in inner and self._if(0.3):
            tag = self.choice(("p", "ins", "span") if in_article else ("p",))
            return f'<{tag} class="{name}">{inner}</{tag}><hr>'
        if in_article and not (tag and self._if(0.4)):
            tag = "section" if kind != "links" and self._if(0.15) else "div"
            return f'<{tag} {self.choice(("class", "id"))}="{name}">{inner}</{tag}>'
        if in_article:
            return f"<{tag}>{inner}</{tag}>"
        return self._element("section" if self._if(0.15) else tag, name, inner)

    def _furniture_content(self, kind: str) -> str:
        level = self.choice((2, 3, 3, 4))
        heading = f"<h{level}>{self._words(1, 3)}</h{level}>" * self._if(0.5)
        if kind == "menu":
            return self._links(2)
        if kind == "links":
            return heading + self._links(8)
        if kind == "byline":
            return self._words(2, 7)
        if kind == "header":
            title_template = self.choice(
                ("<h1>{}</h1>", "<h1><a href=/>{}</a></h1>", "<div>{}</div>", "{}")
            )
            tagline = f"<p>{self._words(3, 12)}</p>" * self._if(0.4)
            return (
                title_template.format(self._words(1, 3))
                + tagline
                + self._some(menu=0.4)
            )
        if kind == "comments":
            return heading + self._comments() + self._some(form=0.2)
        text = self._words(1, self.choice((8, 20, 60))) + "." * self._if(0.7)
        if kind in _BOILERPLATE_PHRASES and self._if(0.4):
            text = f"{self.choice(_BOILERPLATE_PHRASES[kind])} {text}"
        text = self.choice(
            ("{}", "{}", "<p>{}</p>", "<p>{}</p>", "<a href=/>{}</a>")
        ).format(text)
        if kind == "sidebar":
            return (
                heading
                + text
                + self._some(links=0.4, form=0.1, advert=0.1, sidebar=0.2)
            )
        return text + self._links(2) if kind == "footer" and self._if(0.3) else text

    def _comments(self) -> str:
        author_template = self.choice(
            ("", "<b>{0}</b>", "<div>{0}</div>", "<h4><a href=/>{0}</a></h4>")
        )
        template = author_template + self.choice(
            ("<p>{1}.</p>", "<div class=content><p>{1}.</p></div>")
        )
        wrapped = self._element("article", "comment", template)
        template = self.choice(
            (template, f"<li>{template}</li>", wrapped, wrapped, wrapped)
        )
        max_comments = self.choice((1, 3, 10))
        thread = self._times(
            1,
            max_comments,
            lambda: template.format(self._words(1, 4), self._words(3, 70)),
        )
        return f"<ol>{thread}</ol>" if template.startswith("<li>") else thread

    def _links(self, max_words: int) -> str:
        list_template, item_template = self.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 3 + [("<p>{}</p>", "{} | ")]
        )
        links = self._times(
            1,
            6,
            lambda: item_template.format(f"<a href=/>{self._words(1, max_words)}</a>"),
        )
        return list_template.format(links)

    def _wrapped(self, inner: str, tag: str) -> str:
        for _ in range(self.choice((0, 0, 1, 1, 2)) * (not self._is_flat)):
            name = self.choice(_NEUTRAL_NAMES + _ARTICLE_NAMES[1:4])
            name += f" {self._misleading_name()}" * self._if(0.5)
            inner = self._element(tag * self._if(0.5), name, inner)
            tag = ""
        return inner

    def _element(self, tag: str, name: str, inner: str) -> str:
        tag = tag if tag and self._if(self._uses_elements) else "div"
        if not (name and self._if(self._uses_names)):
            name = self._odd_name() * self._if(self._uses_odd_names)
        return (
            f'<{tag} class="{name}">{inner}</{tag}>'
            if name
            else f"<{tag}>{inner}</{tag}>"
        )

    def _furniture_name(self, kind: str | None = None) -> str:
        return self.choice(
            _BOILERPLATE_ELEMENTS[kind or self.choice(list(_BOILERPLATE_ELEMENTS))][
                1
            ].split()
        )

    def _misleading_name(self) -> str:
        return self.choice(_STATE_CLASS_TEMPLATES).format(self._furniture_name())

    def _odd_name(self) -> str:
        return self.choice(_NEUTRAL_NAMES) if self._if(0.5) else self._word()

    def _line(self, min_words: int, max_words: int, full_stop_prob: float) -> str:
        phrase = (
            f"{self.choice(self.choice(list(_BOILERPLATE_PHRASES.values())))} "
            * self._if(0.02)
        )
        self.lines.append(
            phrase + self._words(min_words, max_words) + "." * self._if(full_stop_prob)
        )
        return self.lines[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        syllables = self.choices(_SYLLABLES, k=3 * self.randint(min_words, max_words))
        return " ".join(map("".join, zip(*[iter(syllables)] * 3)))

    def _word(self) -> str:
        return self._words(1, 1)

    def _times(self, min_count: int, max_count: int, render: Callable[[], str]) -> str:
        return "".join(render() for _ in range(self.randint(min_count, max_count)))

    def _if(self, prob: float) -> bool:
        return self.random() < prob
