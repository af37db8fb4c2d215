"""Chat template compiler: parses source to an AST, folds constants and builds Python closures.

The language is the subset of Jinja that chat templates need:

    {{ expression }}   {# comment #}   {%- a dash strips the whitespace on its side -%}
    {% if a %} {% elif b %} {% else %} {% endif %}
    {% for message in messages %} {% endfor %}, with loop.index, index0, first, last and length
    {% generation %} text that the model is trained to produce {% endgeneration %}

Expressions support strings, integers, true, false, none, lists, `a.b` and `a['b']`, `+ - % ~`,
comparisons, `in`, `not`, `and`, `or`, `a if b else c`, and the `FILTERS` after a `|`.

Templates are sandboxed. Nothing is evaluated as Python, dot access is only a dict lookup, and there
are no calls or assignments. The single loop over the messages must be at the top level. Output size
is therefore linear in the conversation length, and any range of turns can be rendered independently.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple
from urllib.parse import quote


class TemplateError(ValueError):
    """Raised when a template is invalid or references an undefined name."""


class Node(NamedTuple):
    """A node of the abstract syntax tree.

    `value` is the constant of a "const", the variable of a "name" or "for", or the operation of a
    "call". Other kinds are "choice" (test, then, else), "and", "or", "emit", "block", "generation".
    """

    kind: str
    value: Any = None
    children: tuple[Node, ...] = ()


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


FILTERS = {
    "trim": str.strip,
    "upper": str.upper,
    "lower": str.lower,
    "capitalize": str.capitalize,
    "length": len,
    "urlencode": quote,
}
_OPERATIONS = {
    **FILTERS,
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, items: item in items,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    # Require an integer: on a string, Python's % would allow formatting to an arbitrary width.
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "list": lambda *items: items,
    "field": lambda obj, name: obj.get(name) if isinstance(obj, dict) else None,
}
# Binary operators, from lowest to highest precedence.
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("+", "-", "~"),
    ("%",),
)
_COMPARISON_LEVEL = 2
_KEYWORDS = {"true": True, "false": False, "none": None}
_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_BODY_PATTERN = rf"""((?:{_STRING_PATTERN}|[^'"])*?)"""
_TAG_PATTERN = re.compile(
    rf"\{{\{{-?{_TAG_BODY_PATTERN}-?\}}\}}|\{{%-?{_TAG_BODY_PATTERN}-?%\}}|\{{#.*?#\}}",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)


class _ExpressionParser:
    """Recursive descent parser for the tokens inside a single tag."""

    def __init__(self, source: str) -> None:
        self._source = source
        self._tokens = _TOKEN_PATTERN.findall(source)[::-1]

    def accept(self, *tokens: str) -> str | None:
        return (
            self._tokens.pop() if self._tokens and self._tokens[-1] in tokens else None
        )

    def take(self, *expected: str) -> str:
        if not self._tokens or (expected and self._tokens[-1] not in expected):
            raise TemplateError(
                f"expected {' or '.join(expected) or 'more'} in {self._source!r}"
            )
        return self._tokens.pop()

    def end(self) -> None:
        if self._tokens:
            raise TemplateError(f"unexpected {self._tokens[-1]} in {self._source!r}")

    def whole(self) -> Node:
        node = self._conditional()
        self.end()
        return node

    def _conditional(self) -> Node:
        value = self._binary(0)
        if not self.accept("if"):
            return value
        condition = self._binary(0)
        else_value = self._conditional() if self.accept("else") else Node("const")
        return Node("choice", None, (condition, value, else_value))

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE):
            return self._postfix()
        if level == _COMPARISON_LEVEL and self.accept("not"):
            return Node("call", "not", (self._binary(level),))
        left = self._binary(level + 1)
        while symbol := self.accept(*_PRECEDENCE[level]):
            kind = symbol if symbol in ("and", "or") else "call"
            left = Node(kind, symbol, (left, self._binary(level + 1)))
        return left

    def _postfix(self) -> Node:
        node = self._atom()
        while symbol := self.accept(".", "[", "|"):
            if symbol == "|":
                node = Node("call", self.take(*FILTERS), (node,))
            elif symbol == ".":
                node = Node("call", "field", (node, Node("const", self.take())))
            else:
                node = Node("call", "field", (node, self._conditional()))
                self.take("]")
        return node

    def _atom(self) -> Node:
        token = self.take()
        if token == "(":
            node = self._conditional()
            self.take(")")
            return node
        if token == "[":
            items = [self._conditional()]
            while self.take(",", "]") == ",":
                items.append(self._conditional())
            return Node("call", "list", tuple(items))
        if token[0] in "'\"":
            escapes = {"n": "\n", "r": "\r", "t": "\t"}
            return Node(
                "const",
                re.sub(r"\\(.)", lambda m: escapes.get(m[1], m[1]), token[1:-1]),
            )
        if token.isdecimal():
            return Node("const", int(token))
        return Node("name", token)


def parse(source: str) -> Node:
    """Parse a template into an abstract syntax tree."""
    # One entry per open tag: its keyword, its condition or loop variable, and one or two bodies.
    stack: list[tuple[str, Any, list[list[Node]]]] = [("", None, [[]])]

    def add_node(node: Node) -> None:
        stack[-1][2][-1].append(node)

    def add_text(text: str, strip_start: bool, strip_end: bool) -> None:
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if strip_start else text
        add_node(
            Node("emit", None, (Node("const", text.rstrip() if strip_end else text),))
        )

    def close_tag() -> str:
        keyword, argument, bodies = stack.pop()
        blocks = [Node("block", None, tuple(body)) for body in (*bodies, [])]
        if keyword in ("if", "elif"):
            add_node(Node("choice", None, (argument, *blocks[:2])))
        else:
            add_node(Node(keyword, argument, (blocks[0],)))
        return keyword

    position, strip_next = 0, False
    for tag in _TAG_PATTERN.finditer(source):
        add_text(source[position : tag.start()], strip_next, tag[0][2] == "-")
        position = tag.end()
        strip_next = tag[0][-3] == "-"
        if tag[1] is not None:
            add_node(Node("emit", None, (_ExpressionParser(tag[1]).whole(),)))
        elif tag[2] is not None:
            parser, (open_keyword, _, bodies) = _ExpressionParser(tag[2]), stack[-1]
            end_keywords = (
                [f"end{open_keyword.removeprefix('el')}"] if open_keyword else []
            )
            branch_keywords = (
                ["elif", "else"]
                if end_keywords == ["endif"] and len(bodies) == 1
                else []
            )
            keyword = parser.take(
                "if", "generation", *(end_keywords or ["for"]), *branch_keywords
            )
            if keyword in branch_keywords:
                bodies.append([])
            if keyword in ("if", "elif"):
                stack.append((keyword, parser.whole(), [[]]))
            elif keyword == "for":
                stack.append((keyword, parser.take(), [[]]))
                parser.take("in")
                parser.take("messages")
            elif keyword == "generation":
                stack.append((keyword, None, [[]]))
            elif keyword in end_keywords:
                while close_tag() == "elif":
                    pass
            parser.end()
    add_text(source[position:], strip_next, False)
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} is not closed")
    return Node("block", None, tuple(stack[0][2][0]))


def _constant_text(node: Node) -> str | None:
    is_constant = node.kind == "emit" and node.children[0].kind == "const"
    return _to_text(node.children[0].value) if is_constant else None


def fold_constants(
    node: Node, constants: Mapping[str, Any], variables: Sequence[str] = ()
) -> Node:
    """Substitute `constants`, evaluate constant subexpressions and merge adjacent literal text."""
    if node.kind == "name" and node.value not in variables:
        bindings = {**_KEYWORDS, **constants}
        if node.value not in bindings:
            raise TemplateError(f"unknown name {node.value}")
        return Node("const", bindings[node.value])
    scope_variables = (node.value, "loop") if node.kind == "for" else variables
    children = tuple(
        fold_constants(child, constants, scope_variables) for child in node.children
    )
    is_constant = [child.kind == "const" for child in children]
    if node.kind == "call" and all(is_constant):
        try:
            return Node(
                "const", _OPERATIONS[node.value](*(child.value for child in children))
            )
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"cannot apply {node.value}: {error}") from None
    if node.kind == "choice" and is_constant[0]:
        return children[1 if children[0].value else 2]
    if node.kind in ("and", "or") and is_constant[0]:
        return children[bool(children[0].value) == (node.kind == "and")]
    if node.kind != "block":
        return node._replace(children=children)
    merged: list[Node] = []
    for child in children:
        for statement in child.children if child.kind == "block" else (child,):
            text = _constant_text(statement)
            if text and merged and (previous_text := _constant_text(merged[-1])):
                merged[-1] = Node("emit", None, (Node("const", previous_text + text),))
            elif text != "":
                merged.append(statement)
    return Node("block", None, tuple(merged))


class _RenderContext:
    """Variables and accumulated output of a single render call."""

    def __init__(self) -> None:
        self.variables: dict[str, Any] = {}
        self.pieces: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []


def _compile_node(node: Node) -> Callable[[_RenderContext], Any]:
    """Compile `node` into a closure that evaluates it against a render context."""
    value = node.value
    child_fns = [_compile_node(child) for child in node.children]

    def emit_text(ctx: _RenderContext) -> None:
        ctx.pieces.append(text := _to_text(child_fns[0](ctx)))
        ctx.length += len(text)

    def render_block(ctx: _RenderContext) -> None:
        for child_fn in child_fns:
            child_fn(ctx)

    def render_generation(ctx: _RenderContext) -> None:
        start, n_prior_spans = ctx.length, len(ctx.spans)
        child_fns[0](ctx)
        ctx.spans[n_prior_spans:] = [(start, ctx.length)]

    operation = _OPERATIONS[value] if node.kind == "call" else None
    return {
        "const": lambda ctx: value,
        "name": lambda ctx: ctx.variables[value],
        "call": lambda ctx: operation(*[child_fn(ctx) for child_fn in child_fns]),
        "choice": lambda ctx: child_fns[1 if child_fns[0](ctx) else 2](ctx),
        "and": lambda ctx: child_fns[0](ctx) and child_fns[1](ctx),
        "or": lambda ctx: child_fns[0](ctx) or child_fns[1](ctx),
        "emit": emit_text,
        "block": render_block,
        "generation": render_generation,
    }[node.kind]


class Template:
    """A compiled template. `constants` are compile-time settings, such as `add_generation_prompt`."""

    def __init__(self, source: str, constants: Mapping[str, Any] | None = None) -> None:
        statements = fold_constants(parse(source), constants or {}).children
        loop_indices = [
            index
            for index, statement in enumerate(statements)
            if statement.kind == "for"
        ]
        if len(loop_indices) != 1:
            raise TemplateError("a template needs exactly one loop over the messages")
        [loop_index] = loop_indices
        self._variable = statements[loop_index].value
        self._header = _compile_node(Node("block", None, statements[:loop_index]))
        self._turn = _compile_node(statements[loop_index].children[0])
        self._footer = _compile_node(Node("block", None, statements[loop_index + 1 :]))

    def render(
        self,
        messages: Sequence[dict[str, str]],
        start_index: int = 0,
        total_messages: int | None = None,
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render `messages` and return the text and the half-open spans of its generation blocks.

        `messages` is a slice, beginning at `start_index`, of a conversation with `total_messages`
        messages. Concatenating the output of consecutive slices gives the full conversation text.
        """
        total_messages = len(messages) if total_messages is None else total_messages
        ctx = _RenderContext()
        if start_index == 0:
            self._header(ctx)
        for index, message in enumerate(messages, start_index):
            loop = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == total_messages - 1,
                "length": total_messages,
            }
            ctx.variables = {self._variable: message, "loop": loop}
            self._turn(ctx)
        if start_index + len(messages) == total_messages:
            self._footer(ctx)
        return "".join(ctx.pieces), ctx.spans
