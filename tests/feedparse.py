"""A small hand-written parser for feed lines, used to check the Spark classification.

It accepts one JSON object per line, with names and strings in double or single quotes. The
valid escapes are JSON's, plus \\' inside single quotes.
"""

from __future__ import annotations

import re


class Bad(Exception):
    pass


_NUM = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_ESC = {'"': '"', "\\": "\\", "/": "/", "b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t"}


class _P:
    def __init__(self, s: str):
        self.s = s
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in " \t\r\n":
            self.i += 1

    def value(self):
        self.ws()
        if self.i >= len(self.s):
            raise Bad("eof")
        c = self.s[self.i]
        if c == "{":
            return self.obj()
        if c == "[":
            return self.arr()
        if c in "\"'":
            return self.string()
        for lit, v in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(lit, self.i):
                self.i += len(lit)
                return v
        m = _NUM.match(self.s, self.i)
        if not m or not m.group(0):
            raise Bad("token")
        self.i = m.end()
        t = m.group(0)
        return float(t) if (m.group(2) or m.group(3)) else int(t)

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("unterminated")
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out).encode("utf-16", "surrogatepass").decode("utf-16")
            if ord(c) < 32:
                raise Bad("control")
            if c == "\\":
                self.i += 1
                if self.i >= len(self.s):
                    raise Bad("eof")
                e = self.s[self.i]
                if e in _ESC:
                    out.append(_ESC[e])
                    self.i += 1
                elif e == "u":
                    h = self.s[self.i + 1 : self.i + 5]
                    if not re.fullmatch(r"[0-9a-fA-F]{4}", h):
                        raise Bad("u")
                    out.append(chr(int(h, 16)))
                    self.i += 5
                elif e == "'" and q == "'":
                    out.append("'")
                    self.i += 1
                else:
                    raise Bad("escape")
                continue
            out.append(c)
            self.i += 1

    def arr(self):
        self.i += 1
        out = []
        self.ws()
        if self.s[self.i : self.i + 1] == "]":
            self.i += 1
            return out
        while True:
            out.append(self.value())
            self.ws()
            c = self.s[self.i : self.i + 1]
            self.i += 1
            if c == "]":
                return out
            if c != ",":
                raise Bad("array")

    def obj(self):
        self.i += 1
        out = {}
        self.ws()
        if self.s[self.i : self.i + 1] == "}":
            self.i += 1
            return out
        while True:
            self.ws()
            if self.s[self.i : self.i + 1] not in ("\"", "'"):
                raise Bad("name")
            k = self.string()
            self.ws()
            if self.s[self.i : self.i + 1] != ":":
                raise Bad("colon")
            self.i += 1
            out[k] = self.value()
            self.ws()
            c = self.s[self.i : self.i + 1]
            self.i += 1
            if c == "}":
                return out
            if c != ",":
                raise Bad("object")


def parse(line: str):
    p = _P(line)
    p.ws()
    if p.s[p.i : p.i + 1] != "{":
        raise Bad("not an object")
    v = p.obj()
    p.ws()
    if p.i != len(p.s):
        raise Bad("trailing")
    return v


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v):
    return (isinstance(v, (int, float))) and not isinstance(v, bool)


def _str_list(v):
    return isinstance(v, list) and all(x is None or isinstance(x, str) for x in v)


REVIEW_KINDS = {
    "reviewerID": "str", "asin": "str", "reviewerName": "str", "reviewText": "str", "summary": "str",
    "reviewTime": "str", "helpful": "intlist", "overall": "num", "unixReviewTime": "int",
}
METADATA_KINDS = {
    "asin": "str", "brand": "str", "description": "str", "imUrl": "str", "title": "str", "price": "num",
    "categories": "strlistlist", "related": "related",
}


def _kind_ok(kind, v):
    if v is None:
        return True
    if kind == "str":
        return isinstance(v, str)
    if kind == "num":
        return _is_num(v)
    if kind == "int":
        return _is_int(v)
    if kind == "intlist":
        return isinstance(v, list) and all(x is None or _is_int(x) for x in v)
    if kind == "strlistlist":
        return isinstance(v, list) and all(x is None or _str_list(x) for x in v)
    if kind == "related":
        if not isinstance(v, dict):
            return False
        return all(v.get(k) is None or _str_list(v.get(k)) for k in ("also_bought", "also_viewed", "bought_together", "buy_after_viewing"))
    raise ValueError(kind)


def classify(feed: str, line: str) -> str | None:
    """'blank', 'unparseable', 'wrong_type' or None for a clean line."""
    if line.strip() == "":
        return "blank"
    try:
        obj = parse(line)
    except (Bad, IndexError):
        return "unparseable"
    kinds = REVIEW_KINDS if feed == "review" else METADATA_KINDS
    for k, kind in kinds.items():
        if not _kind_ok(kind, obj.get(k)):
            return "wrong_type"
    return None


def wrong_fields(feed: str, line: str) -> list[str]:
    obj = parse(line)
    kinds = REVIEW_KINDS if feed == "review" else METADATA_KINDS
    return [k for k, kind in kinds.items() if not _kind_ok(kind, obj.get(k))]
