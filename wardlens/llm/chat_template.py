"""Chat formatting with compiled templates.

The template language has text, ``{{ expression }}``, ``{% for x in list %}``,
``{% if %}`` / ``{% elif %}`` / ``{% else %}`` and ``{% generation %}``, which
marks the text a model is trained to produce. Expressions know strings, numbers,
names, ``a.b``, ``==``, ``!=``, ``~`` (join), ``and``, ``or``, ``not`` and filters
(``a | escape``). There are no calls and no access to Python attributes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHAT_TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape }}<|im_sep|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    r"""Breaks up every ``<|`` by a backslash; one more where some stand already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


FILTERS: dict[str, Callable[[str], str]] = {
    "escape": escape,
    "trim": lambda s: str(s).strip(),
    "upper": lambda s: str(s).upper(),
    "lower": lambda s: str(s).lower(),
}
OPERATIONS = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "~": lambda a, b: f"{a}{b}",
}


class TemplateError(ValueError):
    """The template is not valid."""


@dataclass
class Node:
    """A part of the syntax tree: its kind, a value and the parts below it."""

    kind: str
    value: object = None
    parts: list = field(default_factory=list)


class _Expression:
    """Reads one expression into a tree; constant parts become constants."""

    LEXEME = re.compile(r"\s*(?:(\d+)|'([^']*)'|\"([^\"]*)\"|([A-Za-z_]\w*)|(==|!=|[~|.()]))")

    def __init__(self, source: str):
        self.tokens: list[tuple[str, object]] = []
        at, source = 0, source.strip()
        while at < len(source):
            m = self.LEXEME.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            number, single, double, name, sign = m.groups()
            text = single if single is not None else double
            if number or text is not None:
                self.tokens.append(("constant", int(number) if number else text))
            else:
                self.tokens.append(("name", name) if name else ("sign", sign))
            at = m.end()
        self.at = 0

    def parse(self) -> Node:
        node = self._either("or", lambda: self._either("and", self._negated))
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def _take(self, kind: str, *values: object) -> object:
        if self.at < len(self.tokens) and self.tokens[self.at][0] == kind:
            value = self.tokens[self.at][1]
            if not values or value in values:
                self.at += 1
                return value
        return None

    def _either(self, word: str, below: Callable[[], Node]) -> Node:
        node = below()
        while self._take("name", word):
            node = fold(Node(word, None, [node, below()]))
        return node

    def _negated(self) -> Node:
        if self._take("name", "not"):
            return fold(Node("not", None, [self._negated()]))
        node = self._joined()
        sign = self._take("sign", "==", "!=")
        return fold(Node("operation", sign, [node, self._joined()])) if sign else node

    def _joined(self) -> Node:
        node = self._filtered()
        while self._take("sign", "~"):
            node = fold(Node("operation", "~", [node, self._filtered()]))
        return node

    def _filtered(self) -> Node:
        node = self._atom()
        while self._take("sign", "|"):
            name = self._take("name")
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            node = fold(Node("filter", name, [node]))
        return node

    def _atom(self) -> Node:
        if self.at == len(self.tokens):
            raise TemplateError("an expression ends too early")
        if self._take("sign", "("):
            node = self._either("or", lambda: self._either("and", self._negated))
            if not self._take("sign", ")"):
                raise TemplateError("missing )")
        else:
            kind, value = self.tokens[self.at]
            if kind == "sign":
                raise TemplateError(f"unexpected {value!r}")
            self.at += 1
            node = Node(kind, value)
        while self._take("sign", "."):
            node = Node("item", self._take("name"), [node])
        return node


def fold(node: Node) -> Node:
    """The node's value as a constant if all its parts are constants."""
    if all(p.kind == "constant" for p in node.parts):
        return Node("constant", _expression(node)({}))
    return node


def _expression(node: Node) -> Callable[[dict], object]:
    """A closure that computes an expression from the variables."""
    kind, value, parts = node.kind, node.value, [_expression(p) for p in node.parts]
    if kind == "constant":
        return lambda names: value
    if kind == "name":
        return lambda names: names.get(value, "")
    if kind == "not":
        return lambda names: not parts[0](names)
    if kind == "item":

        def item(names: dict) -> object:
            holder = parts[0](names)
            return holder.get(value, "") if isinstance(holder, dict) else ""

        return item
    if kind == "filter":
        apply = FILTERS[value]
        return lambda names: apply(parts[0](names))
    a, b = parts
    if kind == "and":
        return lambda names: a(names) and b(names)
    if kind == "or":
        return lambda names: a(names) or b(names)
    operate = OPERATIONS[value]
    return lambda names: operate(a(names), b(names))


def parse(template: str) -> Node:
    """The template's syntax tree."""
    root = Node("block")
    stack = [root]
    for piece in re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.DOTALL):
        body = stack[-1].parts
        if piece.startswith("{{"):
            node = _Expression(piece[2:-2]).parse()
            body.append(Node("text", str(node.value)) if node.kind == "constant" else Node("emit", None, [node]))
        elif piece.startswith("{%"):
            word, _, rest = piece[2:-2].strip().partition(" ")
            if word in ("for", "if", "generation"):
                node = Node(word)
                if word == "for":
                    m = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)
                    if not m:
                        raise TemplateError(f"cannot read {piece!r}")
                    node.value = (m[1], _Expression(m[2]).parse())
                elif word == "if":
                    node.parts.append(Node("branch", _Expression(rest).parse()))
                body.append(node)
                stack += [node, node.parts[-1]] if word == "if" else [node]
            elif word in ("elif", "else") and stack[-1].kind == "branch":
                stack.pop()
                condition = _Expression(rest).parse() if word == "elif" else Node("constant", True)
                stack[-1].parts.append(Node("branch", condition))
                stack.append(stack[-1].parts[-1])
            elif word.startswith("end"):
                if stack[-1].kind == "branch":
                    stack.pop()
                if stack[-1].kind != word[3:]:
                    raise TemplateError(f"unexpected {piece!r}")
                stack.pop()
            else:
                raise TemplateError(f"unknown statement {piece!r}")
        elif piece:
            body.append(Node("text", piece))
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1].kind} is not closed")
    return root


@dataclass
class Output:
    """Rendered pieces, their length so far and the generation spans."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Step = Callable[[dict, Output], None]


def _block(nodes: list[Node]) -> Step:
    steps = [_statement(n) for n in nodes]

    def run(names: dict, out: Output) -> None:
        for step in steps:
            step(names, out)

    return run


def _statement(node: Node) -> Step:
    if node.kind == "text":
        text = node.value
        return lambda names, out: out.add(text)
    if node.kind == "emit":
        value = _expression(node.parts[0])
        return lambda names, out: out.add(str(value(names)))
    if node.kind == "for":
        name, items = node.value[0], _expression(node.value[1])
        body = _block(node.parts)

        def loop(names: dict, out: Output) -> None:
            for item in items(names) or ():
                body({**names, name: item}, out)

        return loop
    if node.kind == "if":
        branches = [(_expression(b.value), _block(b.parts)) for b in node.parts]

        def choose(names: dict, out: Output) -> None:
            for condition, body in branches:
                if condition(names):
                    return body(names, out)

        return choose
    body = _block(node.parts)

    def generation(names: dict, out: Output) -> None:
        start = out.length
        body(names, out)
        out.spans.append((start, out.length))

    return generation


def compile_template(template: str) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages to the formatted text and its generation spans."""
    render = _block(parse(template).parts)

    def run(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        render({"messages": messages}, out)
        return "".join(out.pieces), out.spans

    return run


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    The rows of a conversation are its turns in the order of ``turn`` (NULL
    first, ties by role and text; repeated rows are turns of their own). NULL
    roles and texts are empty. Sorted turns stream through the tasks, which hold one
    conversation at a time. ``loss_spans`` are the start and end of the
    generated texts, in characters.
    """
    parse(template)  # fail here rather than in a task

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = compile_template(template)
        current, turns, rows = None, [], []
        for batch in batches:
            for conv, role, text in zip(batch["conv_id"].tolist(), batch["role"], batch["text"]):
                if turns and conv != current:
                    rows.append((current, *run(turns)))
                    turns = []
                current = conv
                turns.append({"role": role or "", "text": text or ""})
            if rows:
                yield _frame(rows)
                rows = []
        if turns:
            yield _frame([(current, *run(turns))])

    turns = conversations.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv_id"), "turn", "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    done = ordered.mapInPandas(render, "conv_id string, formatted string, loss_spans array<struct<start:bigint,end:bigint>>")
    return done.withColumn("conv_id", F.expr("try_cast(conv_id as bigint)"))


def _frame(rows: list[tuple]) -> pd.DataFrame:
    spans = [[{"start": a, "end": b} for a, b in r[2]] for r in rows]
    return pd.DataFrame({"conv_id": [r[0] for r in rows], "formatted": [r[1] for r in rows], "loss_spans": spans})


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what texts formatted by :data:`CHAT_TEMPLATE` contain.

    Turns and generated texts are read from the formatted text and unescaped:
    ``conv_id, n_turns, turns_sha256`` (of role, line break, text, line break per
    turn), ``loss_chars, loss_sha256`` and ``formatted_chars``.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, text, spans in zip(batch["conv_id"].array, batch["formatted"], batch["loss_spans"]):
                turns = TURN.findall(text)
                said = "".join(f"{unescape(role)}\n{unescape(t)}\n" for role, t in turns)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                sha = [hashlib.sha256(x.encode("utf-8", "replace")).hexdigest() for x in (said, loss)]
                rows.append((conv, len(turns), sha[0], len(loss), sha[1], len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInPandas(digest, schema)
