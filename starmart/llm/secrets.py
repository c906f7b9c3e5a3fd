"""Find secrets in source code, configuration and prose.

Two views of a text are combined. Fixed patterns find values behind well-known
names, access key ids and long hexadecimal strings. Besides, assignments
are read as source or configuration syntax, which gives pairs of a name and a
literal; a literal can go over several lines. A name assigned to another name passes its literal on, so a
literal is scored by every name it reaches: sensitive words in the names raise
the score, as do the length and variety of the literal, while placeholders and
names of public things lower it.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.texts import text_function

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
# What is left of a value behind the characters that the pattern above takes.
_QUOTED_REST = {q: re.compile(rf"(?:[^{q}\\\n]|\\.)*(?={q})") for q in "\"'"}
_BARE_REST = re.compile(r"""(?:[^\s"'`,;(){}\[\]<>&]|&(?![\w.\-]+=))*""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS = 6, 20

# A string with its quotes, and strings joined on one line.
_STRING = r"""[A-Za-z]{0,2}(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|`(?:[^`\\\n]|\\.)*`)"""
_PIECE = re.compile(r"""[A-Za-z]{0,2}(["'`])((?:(?!\1)[^\\]|\\.)*)\1""")
# name = literal, name: literal, "name": literal, name := literal, name => literal, name: type = literal
_PAIR = re.compile(
    r"""(?P<name>[A-Za-z_$][\w$.\-]{0,99})["'\]]{0,2}[ \t]{0,20}"""
    r"""(?:\??:[ \t]{0,20}[&*]?[A-Za-z_][\w.\[\]|?<>]{0,60}[ \t]{1,20}(?==[ \t]))?(?::=|=>|[:=](?!=))[ \t]{0,20}"""
    rf"""(?:(?P<quoted>{_STRING}(?:[ \t]{{0,20}}(?:[+.][ \t]{{0,20}})?{_STRING})*)|(?P<bare>(?:[^\s"'`,;(){{}}\[\]<>&]|&(?![\w.\-]+=))+))"""
)
# <name>literal</name>
_ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.\-]{0,99})(?:[ \t][^<>]{0,200})?>(?P<text>[^<>]+)</(?P=name)[ \t]{0,20}>")
# name = """literal""", over any number of lines
_TRIPLE = re.compile(
    r"""(?P<name>[A-Za-z_$][\w$.\-]{0,99})["'\]]{0,2}[ \t]{0,20}(?::=|=>|[:=])[ \t]{0,20}[A-Za-z]{0,2}"""
    r"""(?P<quotes>\"{3}|'{3})(?P<text>.*?)(?P=quotes)""",
    re.DOTALL,
)
# name: | or name: >, with the literal in the deeper indented lines that follow
_BLOCK = re.compile(
    r"""^(?P<lead>[ ]*(?:-[ ]+)*)["']?(?P<name>[A-Za-z_$][\w$.\-]{0,99})["']?[ ]*:[ ]+(?:![^\s]*[ ]+)?[|>][-+0-9]{0,2}[ \t]*(?:\#.*)?\r?\n""",
    re.MULTILINE,
)
_INDENTED = re.compile(r"([ ]*)([^\n]*)(?:\n|\Z)")
# A private key in PEM form; of one that is cut off, the lines that are left.
_PEM = re.compile(
    r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]|-(?!----))*+-----END [A-Z0-9 ]*-----|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,})*)"
)
_OPERATOR = re.compile(r"[=:]")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
_PLAIN_NAME = re.compile(r"[A-Za-z_$][\w$.]*")

# Words in a name that tell of a secret, with their weight.
SENSITIVE_NAMES = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "credential": 3, "credentials": 3,
    "token": 2, "apikey": 3, "bearer": 2, "private": 2, "signing": 1, "encryption": 1, "access": 1, "auth": 1,
    "api": 1, "key": 1, "salt": 1, "session": 1, "client": 1,
}
# Words in a name that tell of something public.
HARMLESS_NAMES = {"public", "name", "path", "file", "url", "uri", "id", "type", "length", "size", "count", "expires"}
PLACEHOLDERS = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|example|changeme|redacted|your[-_ ].*|<.*>|\$\{.*\}|%.*%)$")
LEAST_SCORE = 4.0
LEAST_LITERAL = 8
# Weight of a name that makes a secret even of words with spaces between them.
STRONG_NAME = 3
# Least weight of an element's name in XML, where "key" and the like are common names.
SECRET_ELEMENT = 2


def name_weight(name: str) -> int:
    """How strongly the words of an identifier tell of a secret."""
    words = {part.lower() for part in _NAME_PART.findall(name)}
    return sum(SENSITIVE_NAMES.get(w, 0) for w in words) - 2 * len(words & HARMLESS_NAMES)


def literal_weight(literal: str) -> float:
    """0 for what can't be a secret, else up to 3 by the bits of information in its characters."""
    if len(literal) < LEAST_LITERAL or PLACEHOLDERS.match(literal):
        return 0.0
    counts = Counter(literal)
    bits = sum(n * math.log2(len(literal) / n) for n in counts.values())
    return min(3.0, bits / 20)


def _stripped(text: str, start: int, end: int) -> tuple[int, int]:
    """The place of a part of ``text`` without the white space around it."""
    part = text[start:end]
    return end - len(part.lstrip()), start + len(part.rstrip())


def long_literals(text: str) -> list[tuple[str, int, int]]:
    """Name, start and end of literals that can go over several lines: in triple quotes or indented blocks."""
    found = []
    if '"""' in text or "'''" in text:
        found += [(m["name"], *_stripped(text, *m.span("text"))) for m in _TRIPLE.finditer(text) if m["text"].strip()]
    for head in _BLOCK.finditer(text) if "|" in text or ">" in text else ():
        end = at = head.end()
        while at < len(text):
            line = _INDENTED.match(text, at)
            if line[2].strip():
                if len(line[1]) <= len(head["lead"]):
                    break
                end = line.end()
            at = line.end()
        if end > head.end():
            found.append((head["name"], *_stripped(text, head.end(), end)))
    return found


def reached_weights(passed: dict[str, list[str]], names: set[str]) -> dict[str, int]:
    """For each name the highest weight among itself and all names that its literal reaches.

    ``passed`` holds for a name those whose literals it takes. Weights spread from the
    heaviest name backwards, so each name is visited once.
    """
    weights = {name: name_weight(name) for name in names}
    best: dict[str, int] = {}
    for heaviest in sorted(weights, key=weights.get, reverse=True):
        waiting = [heaviest]
        while waiting:
            name = waiting.pop()
            if name not in best:
                best[name] = weights[heaviest]
                waiting += passed.get(name, ())
    return best


def quoted_literal(text: str, start: int, end: int) -> tuple[int, int, str]:
    """Start and end of a string within its quotes, or of all strings joined there, and what they say together."""
    pieces = list(_PIECE.finditer(text, start, end))
    return pieces[0].start(2), pieces[-1].end(2), "".join(piece[2] for piece in pieces)


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Places of literals that reach a name telling of a secret, and of private keys in PEM form."""
    pairs, at = [], 0
    while operator := _OPERATOR.search(text, at):
        start = text.rfind("\n", 0, operator.start()) + 1
        at = text.find("\n", operator.start())
        at = len(text) if at < 0 else at
        pairs.extend(_PAIR.finditer(text, start, at))
    passed: dict[str, list[str]] = {}  # name -> the names assigned to it
    literals = [(name, start, end, text[start:end]) for name, start, end in (long_literals(text) if pairs else ())]
    for element in _ELEMENT.finditer(text) if "</" in text else ():
        if name_weight(element["name"]) >= SECRET_ELEMENT and element["text"].strip():
            start, end = _stripped(text, *element.span("text"))
            literals.append((element["name"], start, end, text[start:end]))
    for pair in pairs:
        if pair["quoted"] is not None:
            literals.append((pair["name"], *quoted_literal(text, *pair.span("quoted"))))
            continue
        if _PLAIN_NAME.fullmatch(pair["bare"]):
            passed.setdefault(pair["name"], []).append(pair["bare"])
            if not re.search(r"\d", pair["bare"]):
                continue
        literals.append((pair["name"], *pair.span("bare"), pair["bare"]))
    weights = reached_weights(passed, {name for name, *_ in literals}.union(passed))
    found = [m.span() for m in _PEM.finditer(text)]
    for name, start, end, literal in literals:
        value = literal_weight(literal)
        if not value:
            continue
        weight = weights[name]
        if weight + value >= LEAST_SCORE and weight >= (STRONG_NAME if re.search(r"\s", literal) else 1):
            found.append((start, end))
    return found


def _value_end(text: str, assigned: re.Match) -> int:
    """Where the value of a match of ``_ASSIGN`` ends: at its closing quote, else at a delimiter."""
    quoted = _QUOTED_REST.get(text[assigned.start(2) - 1])
    rest = quoted and quoted.match(text, assigned.end())
    return (rest or _BARE_REST.match(text, assigned.end())).end()


def _uncovered(literals: list[tuple[int, int]], known: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The literals that don't lie within a ``known`` span or another literal."""
    spans = sorted([(start, -end, False) for start, end in known] + [(start, -end, True) for start, end in literals])
    left, reached = [], -1
    for start, end, is_literal in spans:
        if is_literal and -end > reached:
            left.append((start, -end))
        reached = max(reached, -end)
    return left


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (a position in ``KINDS``) and end of every secret, in code points, in order.

    Where a fixed pattern stops within a value, the whole value counts as a literal
    too. Literals that lie within another secret are left out.
    """
    assigned = _ASSIGN.finditer(text) if _OPERATOR.search(text) else ()
    assigned = [m for m in assigned if len(m[2]) >= MIN_ASSIGNED]
    found = [(m.start(), 0, m.end()) for m in assigned]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    literals = [(m.start(2), _value_end(text, m)) for m in assigned] + sensitive_literals(text)
    left = _uncovered(literals, [(start, end) for start, _, end in found])
    return sorted(found + [(start, 3, end) for start, end in left])


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every secret replaced by a mark."""
    parts, done = [], 0
    for start, _, end in find_secrets(text):
        if end > done:
            parts += [text[done:start], mark] if start >= done else []
            done = end
    return "".join(parts) + text[done:]


def secret_spans(text: Column) -> Column:
    """Secrets of a text column as an array of ``kind``, ``start`` and ``end``; none for null texts."""

    def work(texts: pa.Array) -> pa.Array:
        found = [find_secrets(t or "") for t in texts.to_pylist()]
        spans = [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in own] for own in found]
        kinds = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(spans, pa.list_(kinds))

    return text_function("array<struct<kind:string,start:int,end:int>>", lambda: work)(text)


def redacted(text: Column) -> Column:
    """A text column with its secrets replaced; null stays null."""

    def work(texts: pa.Array) -> pa.Array:
        return pa.array([t and redact(t) for t in texts.to_pylist()], pa.string())

    return text_function("string", lambda: work)(text)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
