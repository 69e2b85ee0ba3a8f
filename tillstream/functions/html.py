"""HTML to readable text with the standard library, for alert e-mails that only carry HTML.

Text nodes outside ``script``, ``style`` and comments are kept with entities unescaped, joined by
newlines; runs of three or more newlines become two and the result is stripped.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_SKIP = {"script", "style"}


class _TextCollector(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self._skip_depth = 0

    def handle_starttag(self, tag, attrs):
        if tag in _SKIP:
            self._skip_depth += 1

    def handle_endtag(self, tag):
        if tag in _SKIP and self._skip_depth:
            self._skip_depth -= 1

    def handle_data(self, data):
        if not self._skip_depth:
            self.parts.append(data)


def html_to_text(html: str | None) -> str | None:
    if html is None:
        return None
    parser = _TextCollector()
    parser.feed(html)
    parser.close()
    text = "\n".join(parser.parts)
    return re.sub(r"\n{3,}", "\n\n", text).strip()


def html_to_text_series(series):
    """Vectorised form for a pandas UDF: one call per Arrow batch."""
    return series.map(html_to_text)
