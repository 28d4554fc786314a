"""Reference implementations of the page jobs, using an HTML parser and plain Python loops."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import cache
from functools import cached_property
from html.parser import HTMLParser
from itertools import pairwise, takewhile
from urllib.parse import urljoin

import numpy as np

INDEX_URL = "https://example.org/rules"
NUMBER_LINK = "/laws-regs/interlinking/standards/"


@dataclass
class Token:
    kind: str
    value: str
    attributes: dict = field(default_factory=dict)

    def opens(self, tag):
        return self.kind == "start" and self.value == tag

    def closes(self, tag):
        return self.kind == "end" and self.value == tag

    def has_class(self, name):
        return name in self.attributes.get("class", "").split()


class Tokenizer(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tokens = []

    def handle_starttag(self, tag, attrs):
        self.tokens.append(
            Token("start", tag, {k: v or "" for k, v in reversed(attrs)})
        )

    def handle_endtag(self, tag):
        self.tokens.append(Token("end", tag))

    def handle_data(self, data):
        if not self.cdata_elem and data.strip("\t\n"):
            self.tokens.append(Token("text", data))


@cache
def tokenize(html):
    tokenizer = Tokenizer()
    tokenizer.feed(html)
    tokenizer.close()
    return tokenizer.tokens


def elements(tokens, tag):
    """Yield the start token and inner tokens of each element with the given tag."""
    for start, token in enumerate(tokens):
        if token.opens(tag):
            depth, stop = 1, start + 1
            while stop < len(tokens):
                depth += tokens[stop].opens(tag) - tokens[stop].closes(tag)
                if not depth:
                    break
                stop += 1
            yield token, tokens[start + 1 : stop]


def text_of(tokens):
    text = "".join(token.value for token in tokens if token.kind == "text")
    return re.sub(" +", " ", re.sub("[\t\n]", "", text)).strip(" ") or None


def parse_header(tokens):
    for tag, inner in elements(tokens, "ul"):
        if tag.attributes.get("class") == "bulleted-list-header node-header":
            values = []
            for _, item in elements(inner, "li"):
                label_ids = {
                    id(token)
                    for _, label in elements(item, "strong")
                    for token in label
                }
                values.append(
                    text_of(token for token in item if id(token) not in label_ids)
                )
            return (
                (*values[:6], None)
                if len(values) >= 6
                else (*[None] * 6, "short_header")
            )
    return (*[None] * 6, "no_header")


def extract_block_key(block):
    for div, link in pairwise(block):
        if div.opens("div") and div.has_class(
            "paragraph--type--regulations-standard-number"
        ):
            if link.opens("a") and NUMBER_LINK in link.attributes.get("href", ""):
                return link.attributes["href"].partition(NUMBER_LINK)[2] or None
    ids = [
        t.attributes["id"] for t in block if t.opens("span") and "id" in t.attributes
    ]
    return (ids[0] or None) if ids else None


def extract_block_text(block):
    for _, bold in elements(block, "strong"):
        if (
            bold
            and bold[0].opens("em")
            and len(next(elements(bold, "em"))[1]) == len(bold) - 2
        ):
            return text_of(bold)
    for start, token in enumerate(block):
        if token.has_class("standard-paragraph-body-p"):
            return text_of(takewhile(lambda t: not t.closes("div"), block[start:]))
    return None


def extract_blocks(tokens):
    blocks = [
        inner for tag, inner in elements(tokens, "div") if tag.has_class("field--item")
    ]
    return [(extract_block_key(block), extract_block_text(block)) for block in blocks]


def extract_section_title(section):
    for start, token in enumerate(section):
        if token.opens("h4") and token.has_class("text-green"):
            title = list(takewhile(lambda t: not t.opens("br"), section[start:]))
            return text_of(title) if start + len(title) < len(section) else None
    return None


def is_rule(url):
    return re.search("[0-9]{4}/[0-9]{4}[.][0-9]", url) and not re.search(
        "App[A-Z]", url
    )


class PageQueryOracle:
    """Test oracle with one method per named query, each returning the expected rows."""

    def __init__(self, rows):
        self.rows = rows
        self.urls = {row["url"] for row in rows}
        fetched = {
            (r["url"], r["fetched_at"]): r["html"]
            for r in rows
            if r["html"] is not None
        }
        self.fetches = {key: tokenize(html) for key, html in sorted(fetched.items())}
        self.current = {url: tokens for (url, _), tokens in self.fetches.items()}
        self.html = {url: html for (url, _), html in sorted(fetched.items())}
        self.targets = defaultdict(set)
        for url, _, _, href in self.extract_links():
            self.targets[url].add(href.partition("#")[0])

    def page_plain_text(self):
        return [(url, text_of(tokens)) for url, tokens in self.current.items()]

    def extract_links(self):
        for (url, fetched_at), tokens in self.fetches.items():
            links = [
                t.attributes for t in tokens if t.opens("a") and "href" in t.attributes
            ]
            for position, link in enumerate(links):
                yield url, fetched_at, position, urljoin(url, link["href"].strip())

    def discover_rule_pages(self):
        part_pattern = "1904|1910|1915|1917|1918|1926|1928"
        listings = [
            url for url in self.targets[INDEX_URL] if re.search(part_pattern, url)
        ]
        counts = [
            (u, sum(u in self.targets[page] for page in listings)) for u in self.current
        ]
        return [(url, count) for url, count in counts if count and is_rule(url)]

    def missing_rule_pages(self):
        for url in set().union(*self.targets.values()) - set(self.current):
            if is_rule(url):
                referrers = [
                    page for page, targets in self.targets.items() if url in targets
                ]
                status = "fetch_failed" if url in self.urls else "never_fetched"
                yield url, status, len(referrers), min(referrers)

    def crawl_depths(self):
        visited, frontier, depth = (
            {},
            {INDEX_URL: None} if INDEX_URL in self.current else {},
            0,
        )
        while frontier:
            visited |= {url: (depth, parent) for url, parent in frontier.items()}
            links = [
                (b, a) for a in sorted(frontier, reverse=True) for b in self.targets[a]
            ]
            frontier = {
                b: a for b, a in links if b in self.current and b not in visited
            }
            depth += 1
        return [(url, *visited.get(url, (None, None))) for url in self.current]

    def rule_reference_rank(self):
        urls = list(filter(is_rule, self.current))
        links = np.array(
            [[a != b and b in self.targets[a] for a in urls] for b in urls], float
        )
        transitions = np.where(links.any(axis=0), links, 1)
        coefficients = np.eye(len(urls)) - 0.85 * transitions / transitions.sum(axis=0)
        scores = np.linalg.solve(coefficients, np.full(len(urls), 0.15 / len(urls)))
        return zip(
            urls, links.sum(axis=1).astype(int).tolist(), scores.tolist(), strict=True
        )

    def page_headers(self):
        return [
            (url, *parse_header(self.current[url]))
            for url, _ in self.discover_rule_pages()
        ]

    def rule_blocks(self):
        for url, tokens in self.current.items():
            for position, block in enumerate(extract_blocks(tokens)):
                yield url, position, *block

    def rule_revisions(self):
        for (old_url, _, old), (url, fetched_at, new) in pairwise(self._editions):
            for key in {*old, *new} if url == old_url else ():
                change = (
                    "added"
                    if key not in old
                    else "removed" if key not in new else "reworded"
                )
                if change != "reworded" or old[key] != new[key]:
                    yield url, fetched_at, key, change, old.get(key), new.get(key)

    def sources_on(self, day):
        """Return each paragraph's (url, fetched_at, text) as of the end of the given day."""
        snapshot = {url: rest for url, *rest in self._editions if rest[0].date() <= day}
        priority_asc = sorted(
            sorted(snapshot.items(), reverse=True), key=lambda page: page[1][0]
        )
        return {
            key: (url, fetched_at, text)
            for url, (fetched_at, texts) in priority_asc
            for key, text in texts.items()
        }

    def rule_wording_history(self):
        active = {}
        for day in sorted({fetched_at.date() for _, fetched_at in self.fetches}):
            sources = self.sources_on(day)
            for key, (valid_from, source) in list(active.items()):
                if sources.get(key) != source:
                    yield key, valid_from, day, *active.pop(key)[1]
            active = {key: (day, source) for key, source in sources.items()} | active
        yield from (
            (key, valid_from, None, *source)
            for key, (valid_from, source) in active.items()
        )

    def catalog_page_changes(self):
        baseline = PageQueryOracle(
            [row for row in self.rows if row["fetched_at"].year < 2020]
        )
        baseline_html = {
            url: baseline.html[url] for url, _ in baseline.discover_rule_pages()
        }
        for url, *_, number, _, reason in self.page_headers():
            status = (
                "unchanged" if baseline_html.get(url) == self.html[url] else "changed"
            )
            count = (
                None
                if reason
                else sum(bool(key) for key, _ in extract_blocks(self.current[url]))
            )
            yield url, status if url in baseline_html else "new", number, count, reason

    def federal_catalog(self):
        for (
            url,
            part,
            part_title,
            subpart,
            subpart_title,
            number,
            title,
            error,
        ) in self.page_headers():
            blocks = [block for block in extract_blocks(self.current[url]) if block[0]]
            for key, text in () if error else [*blocks, (number, title)]:
                yield part_title, key, number, subpart, text, subpart_title, part, title

    def state_catalog(self):
        for _, heading, title, _, _, rule in self._state_rows():
            if rule:
                yield heading, rule[0], rule[0], None, rule[1], None, None, title

    def skipped_state_rules(self):
        for url, _, _, row, cells, rule in self._state_rows():
            number = text_of(cells[0][1]) if cells else None
            if not rule and (number or "").startswith("437"):
                if row.attributes or any(tag.attributes for tag, _ in cells):
                    yield url, number, "attributes"
                else:
                    yield url, number, (
                        "cell_count" if len(cells) != 2 else "leading_markup"
                    )

    @cached_property
    def _editions(self):
        versions = [
            (
                url,
                fetched_at,
                {key: text for key, text in reversed(extract_blocks(tokens)) if key},
            )
            for (url, fetched_at), tokens in self.fetches.items()
        ]
        return [version for version in versions if version[2]]

    def _state_rows(self):
        for url, tokens in self.current.items():
            if re.match(
                r"https://state\.example\.org/rules/division-[1-6]\.aspx(\?|$)", url
            ):
                heading = next(
                    (text_of(inner) for _, inner in elements(tokens, "h2")), None
                )
                for tag, section in elements(tokens, "div"):
                    if tag.attributes.get("class") == "anchor rule-section":
                        for row, inner in elements(section, "tr"):
                            cells = list(elements(inner, "td"))
                            title = extract_section_title(section)
                            yield url, heading, title, row, cells, parse_rule(
                                row, cells
                            )


def parse_rule(row, cells):
    plain_cells = [inner for tag, inner in cells if not tag.attributes]
    if (
        row.attributes
        or len(plain_cells) != 2
        or not plain_cells[0]
        or plain_cells[0][0].kind != "text"
    ):
        return None
    return (
        list(map(text_of, plain_cells))
        if re.match("[\t\n]*437", plain_cells[0][0].value)
        else None
    )
