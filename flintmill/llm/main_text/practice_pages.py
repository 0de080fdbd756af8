"""Generate synthetic articles in random page layouts, for training when no labelled pages are available.

The words are random, and boilerplate uses the same text generator as the article, so only page structure
distinguishes them. Each site marks up its sections with semantic tags, class names, both or neither.
"""

import random
import string
from collections.abc import Callable

from flintmill.llm.main_text.markup import HINT_WORDS, Hint

# Per-site probabilities that a section gets (a semantic tag, a descriptive class name).
_MARKUP_PROFILES = (
    (1, 1),
    (1, 0.9),
    (1, 0.3),
    (0.5, 0.8),
    (0, 1),
    (0, 0.8),
    (0, 0),
    (0, 0),
)


def practice_page(seed: int) -> tuple[str, str]:
    """Return a synthetic page's HTML and its main text, one block per line."""
    site = _SyntheticSite(seed)
    return site.page().replace("<a>", '<a href="/">'), "\n".join(site.main_blocks)


class _SyntheticSite(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.main_blocks: list[str] = []
        self._semantic, self._named = self.choice(_MARKUP_PROFILES)
        self._paragraph_tag = self.choices(["p", "div", "br"], [14, 2, 1])[0]
        self._paragraph_class = self._word()
        self._punctuated = self._chance(0.85)
        self._title_tag = self.choices(["h1", "h2", ""], [15, 3, 2])[0]
        self._nesting = self.choice([0, 0, 0.5])
        self._in_table = self._chance(0.03 if self._semantic else 0.2)

    def page(self) -> str:
        if self._chance(0.08):
            return self._wrapped(
                self.choice(
                    [self._article, self._prose, self._paragraph, self._main_text]
                )()
            )
        omit_article = self._semantic + self._named > 1.5 and self._chance(0.1)
        has_separate_title = (
            self._title_tag == "h1" and not omit_article and self._chance(0.1)
        )
        banner = f"<div>{self._title()}</div>" if has_separate_title else ""
        main_column = self._some(0.2, self._menu, self._advert) + (
            "" if omit_article else self._article(not banner)
        )
        main_column += self._some(0.4, self._comments, self._links, self._advert)
        main_column = (
            self._part(Hint.CONTENT, main_column, "main")
            if self._chance(0.55)
            else main_column
        )
        columns = [
            self._some(0.25, self._sidebar),
            main_column,
            self._some(0.45, self._sidebar),
        ]
        top = (
            self._some(0.3, self._notice)
            + self._some(0.6, self._header, self._menu)
            + self._some(0.4, self._advert)
        )
        bottom = self._some(0.2, self._form, self._advert) + self._some(
            0.9, self._footer
        )
        if self._in_table:
            rows = (
                "".join(f"<td>{cell}</td>" for cell in row)
                for row in ([top + banner], columns, [bottom])
            )
            return f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"
        return self._wrapped(
            top
            + banner
            + self._wrapped("".join(columns))
            + bottom
            + self._some(0.2, self._notice)
        )

    def _title(self) -> str:
        return (
            f"<{self._title_tag}>{self._main(self._words(1, 12))}</{self._title_tag}>"
            if self._title_tag
            else ""
        )

    def _article(self, include_title: bool = True) -> str:
        header = self._title() if include_title else ""
        header += self._some(
            0.15, lambda: self._part(Hint.SOCIAL, self._words(2, 6), surely=True)
        )
        if self._chance(0.2):
            header = (
                f"<header>{header}</header>"
                if self._semantic == 1
                else f'<div class="post-header">{header}</div>'
            )
        if "<h1>" in header and self._chance(0.03):
            body = ""
        elif self._chance(0.2):
            tag = self.choice(["section", "div"])
            class_name = self._word()
            sections = (
                f'<{tag} class="{class_name}">{self._prose()}</{tag}>'
                for _ in range(self.randint(2, 3))
            )
            body = "".join(
                section + self._some(0.3, self._insert) for section in sections
            )
        elif self._chance(0.35):
            body = self._some(0.25, self._paragraph) + self._part(
                Hint.CONTENT, self._prose()
            )
        else:
            body = self._prose()
        footer = self._some(
            0.12,
            self._insert,
            lambda: self._comments(True),
            lambda: self._footer(surely=True),
        )
        return self._part(Hint.CONTENT, header + body + footer, "article")

    def _prose(self) -> str:
        builders = (
            self._paragraph,
            self._heading,
            self._list,
            self._quotation,
            self._table,
            self._insert,
        )
        sampled_builders = self.choices(
            builders,
            [28, 3, 2, 2, 1, 3],
            k=self.choice([0, 0, 1, 1, 2, 3, 4, 5, 8, 12, 16, 40]),
        )
        return self._paragraph() + "".join(builder() for builder in sampled_builders)

    def _paragraph(self) -> str:
        text = self._main_text()
        html_by_tag = {
            "p": f"<p>{text}</p>",
            "div": f'<div class="{self._paragraph_class}">{text}</div>',
        }
        return html_by_tag.get(self._paragraph_tag, f"{text}<br><br>")

    def _heading(self) -> str:
        return f"<h2>{self._main(self._words(1, 8))}</h2>"

    def _list(self) -> str:
        return (
            f"<ul>{self._several(1, 5, lambda: f'<li>{self._main_text()}</li>')}</ul>"
        )

    def _quotation(self) -> str:
        templates = (
            "<blockquote><p>{}</p></blockquote>",
            "<pre>{}</pre>",
            "<figure><figcaption>{}</figcaption></figure>",
        )
        return self.choice(templates).format(self._main_text())

    def _table(self) -> str:
        def build_row() -> str:
            return f"<tr>{self._several(1, 3, lambda: f'<td>{self._main(self._words(1, 9))}</td>')}</tr>"

        return f"<table>{self._several(1, 3, build_row)}</table>"

    def _main_text(self) -> str:
        words = self._main(self._sentences()).split()
        if self._chance(0.25):
            link_start = self.randrange(len(words))
            link_end = min(link_start + self.randint(0, 8), len(words) - 1)
            words[link_start] = f"<a>{words[link_start]}"
            words[link_end] += "</a>"
        return " ".join(words)

    def _insert(self) -> str:
        """Clutter inside the article, which gives itself away by its name, its links or its controls."""
        hint = self.choice(
            [Hint.ADVERT, Hint.ADVERT, Hint.SIDEBAR, Hint.NOTICE, Hint.SOCIAL]
        )
        class_name = self._name(hint)
        text = self._sentences()
        builders = (
            lambda: self._part(hint, self._remark(), "aside", surely=True),
            lambda: self._part(hint, self._remark(), surely=True),
            lambda: self.choice(
                [
                    f'<p class="{class_name}">{text}</p>',
                    f'<p><span class="{class_name}">{text}</span></p>',
                ]
            ),
            lambda: f"<div hidden>{text}</div>",
            lambda: self._part(hint, f"<a>{text}</a>"),
            self._links,
            self._form,
        )
        return self.choice(builders)()

    def _header(self) -> str:
        site_name = self.choice(
            ["<h1><a>{}</a></h1>", "<div>{}</div>", "<a>{}</a>"]
        ).format(self._words(1, 3))
        if self._chance(0.12 if self._title_tag == "h1" else 0.6):
            site_name = f"<h1>{self._words(1, 3)}</h1>"
            has_menu = self._chance(0.5)
            masthead = site_name + (self._menu() if has_menu else self._remark())
            return self._part(Hint.HEADER, masthead, "header", surely=not has_menu)
        return self._part(
            Hint.HEADER,
            site_name + self._some(0.4, self._remark, self._menu, self._form),
            "header",
        )

    def _menu(self) -> str:
        item_template, menu_template = self.choice(
            [("<li><a>{}</a></li>", "<ul>{}</ul>"), ("<a>{}</a> | ", "{}")]
        )
        return self._part(
            Hint.MENU,
            menu_template.format(
                self._several(2, 7, lambda: item_template.format(self._words(1, 2)))
            ),
            "nav",
        )

    def _links(self) -> str:
        item_template = self.choice(["<li><a>{}</a></li>", "<p><a>{}</a></p>"])
        links = self._several(2, 5, lambda: item_template.format(self._words(2, 12)))
        title = self._some(0.6, lambda: f"<h3>{self._words(1, 3)}</h3>")
        return self._part(
            Hint.SIDEBAR,
            title + (f"<ul>{links}</ul>" if "<li>" in item_template else links),
        )

    def _sidebar(self) -> str:
        widgets = self._links, self._teasers, self._remark, self._advert, self._form
        return self._part(
            Hint.SIDEBAR, self._several(1, 3, lambda: self.choice(widgets)()), "aside"
        )

    def _teasers(self) -> str:
        tag = self.choice(["article", "div"])
        return self._several(
            2,
            3,
            lambda: f"<{tag}><h3><a>{self._words(3, 12)}</a></h3>{self._remark()}</{tag}>",
        )

    def _comments(self, in_article: bool = False) -> str:
        tag = self.choice(["div", "div", "li", "article"])
        class_name = self._name(Hint.COMMENTS, self._named)
        author_template = self.choice(
            [
                "<div><a>{}</a></div>",
                "<b>{}</b> ",
                "<h4>{}</h4>",
                "<span>{}</span> ",
                "",
            ]
        )
        reply_link = self.choice(["", "<a>reply</a>"])

        def build_comment() -> str:
            return f'<{tag} class="{class_name}">{author_template.format(self._words(1, 3))}{self._remark()}{reply_link}</{tag}>'

        title = self._some(0.6, lambda: f"<h3>{self._words(1, 3)}</h3>")
        thread = (
            title
            + self._several(1 + in_article, 6, build_comment)
            + self._some(0.3, self._form)
        )
        return self._part(
            Hint.COMMENTS,
            thread,
            surely=in_article and (self._semantic > 0 or not author_template),
        )

    def _advert(self) -> str:
        return self._part(
            Hint.ADVERT,
            self._remark() + self._some(0.4, lambda: f" <a>{self._words(1, 4)}</a>"),
        )

    def _notice(self) -> str:
        return self._part(
            Hint.NOTICE,
            self._remark() + self.choice(["", "<button></button>", " <a>ok</a>"]),
        )

    def _form(self) -> str:
        form = f"<form>{self._some(0.5, self._remark)}<label>{self._words(1, 3)}</label><input></form>"
        return (
            self._part(Hint.FORM, self._remark() + form) if self._chance(0.4) else form
        )

    def _footer(self, surely: bool = False) -> str:
        footer_text = self.choice(["© {}", "<p>© {}</p>", "<p>{}</p>"]).format(
            self._sentences()
        )
        return self._part(
            Hint.FOOTER,
            self._some(0.3, self._menu, self._remark) + footer_text,
            "footer",
            surely,
        )

    def _remark(self) -> str:
        return self.choice(["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", " {} "]).format(
            self._sentences()
        )

    def _wrapped(self, html: str) -> str:
        """Wrap ``html`` in a random number of containers, some with misleading class names."""
        for _ in range(self.choice([0, 0, 0, 1, 1, 2, 3, 8])):
            is_misleading = (
                ("<h1>" in html or self._named == 1)
                and self.main_blocks
                and self._chance(0.2)
            )
            class_name = self._name(
                (
                    self.choice([Hint.SIDEBAR, Hint.ADVERT, Hint.MENU])
                    if is_misleading
                    else Hint.CONTENT
                ),
                0.5,
            )
            tag = "form" if is_misleading and self._chance(0.2) else "div"
            html = f'<{tag} class="{class_name}">{html}</{tag}>'
        return html

    def _part(
        self, hint: Hint, html: str, semantic_tag: str = "div", surely: bool = False
    ) -> str:
        """Wrap a section using the site's markup profile. ``surely`` forces a semantic tag or descriptive class name."""
        tag = semantic_tag if self._chance(self._semantic) else "div"
        class_name = self._name(
            hint, self._named / 2 if tag != "div" else 1 if surely else self._named
        )
        if (
            self._in_table
            and not (surely or self._named)
            and hint in Hint.HEADER | Hint.FOOTER
        ):
            return html
        inner_html = f"<div>{html}</div>" if self._chance(self._nesting) else html
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _name(self, hint: Hint, probability: float = 1) -> str:
        if not self._chance(probability):
            return self._word()
        prefix = (
            self.choice(HINT_WORDS[Hint.CONTENT].split()) if self._chance(0.2) else "x"
        )
        return f"{prefix}-{self.choice(HINT_WORDS[hint].split())}"

    def _main(self, text: str) -> str:
        self.main_blocks.append(text)
        return text

    def _sentences(self) -> str:
        return (
            self._words(1, self.choice([1, 3, 12, 30, 30, 60, 60, 120, 400]))
            + "." * self._punctuated
        )

    def _words(self, min_count: int, max_count: int) -> str:
        count = self.randint(min_count, max_count)
        vocabulary = [self._word() for _ in range(min(count, 3))]
        return " ".join(
            vocabulary + self.choices(vocabulary, k=count - len(vocabulary))
        )

    def _word(self) -> str:
        return "".join(self.choices(string.ascii_lowercase, k=self.randint(1, 9)))

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(builder() for _ in range(self.randint(min_count, max_count)))

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self.random() < probability
