"""A small, sandboxed template language for chat formats, compiled to Python closures.

A template is text with the following tags. A ``-`` just inside a tag strips adjacent whitespace.

``{{ expression }}``
    Outputs a value.
``{% for NAME in messages %} ... {% endfor %}``
    Iterates over the turns in order. Must appear exactly once, at the top level. Inside it ``NAME``
    has ``role`` and ``content``, and ``loop`` has ``index``, ``first``, ``last`` and ``length``.
``{% if ... %} ... {% elif ... %} ... {% else %} ... {% endif %}``
    Renders the first matching branch.
``{% generation %} ... {% endgeneration %}``
    Marks its output as a training target for the loss mask.
``{# ... #}``
    A comment.

Expressions are a subset of Python's: literals, lists, names, ``a.field``, comparisons, ``in``,
``and``, ``or``, ``not``, ``+``, ``-``, ``%``, ``x if c else y``, and calls to ``FUNCTIONS``.
Nothing is passed to ``eval`` and field access is always a dictionary lookup, so a template cannot
reach the interpreter. With only one loop, rendering time is linear in the conversation length.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any

FUNCTIONS = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len}

_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}

_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_MESSAGE_FIELDS = ("role", "content")
_LOOP_FIELDS = ("index", "first", "last", "length")


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not allow."""


@dataclass(frozen=True)
class TextNode:
    """Literal text, rendered verbatim."""

    text: str


@dataclass(frozen=True)
class OutputNode:
    """An expression whose value is written to the output."""

    value: ast.expr


@dataclass(frozen=True)
class IfNode:
    """A conditional with two branches."""

    test: ast.expr
    then: list["Node"]
    otherwise: list["Node"]


@dataclass(frozen=True)
class GenerationNode:
    """A block whose output is recorded as a loss span."""

    body: list["Node"]


@dataclass(frozen=True)
class ForNode:
    """A loop that renders its body once per message, with the message bound to ``name``."""

    name: str
    body: list["Node"]


Node = TextNode | OutputNode | IfNode | GenerationNode | ForNode
Scope = Mapping[str, Mapping[str, Any]]


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the start and end code point offsets of each loss span."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    marks: list[tuple[int, int]] = field(default_factory=list)

    def write(self, piece: str) -> None:
        """Append text to the buffer."""
        self.pieces.append(piece)
        self.length += len(piece)

    def text(self) -> str:
        """Return the text rendered so far."""
        return "".join(self.pieces)


Writer = Callable[[Scope, RenderBuffer], None]
Renderer = Callable[[Iterable[Mapping[str, str]], int, int], RenderBuffer]


def compile_template(source: str, constants: Mapping[str, Any]) -> Renderer:
    """Compile a template into a ``render(messages, offset, total)`` function.

    The function renders a slice starting at ``offset`` in a conversation of ``total`` messages.
    Content before the loop is emitted with the first message and content after it with the last,
    so slices can be rendered independently and concatenated.
    """
    tree = fold_constants(parse_template(source), constants)
    loop_indices = [i for i, node in enumerate(tree) if isinstance(node, ForNode)]
    if len(loop_indices) != 1:
        raise TemplateError("a template needs exactly one loop over messages")
    loop = tree[loop_indices[0]]
    write_prefix = _compile_nodes(tree[: loop_indices[0]], {})
    write_suffix = _compile_nodes(tree[loop_indices[0] + 1 :], {})
    write_body = _compile_nodes(
        loop.body, {loop.name: _MESSAGE_FIELDS, "loop": _LOOP_FIELDS}
    )
    loop_var = loop.name

    def render(
        messages: Iterable[Mapping[str, str]], offset: int, total: int
    ) -> RenderBuffer:
        out, index = RenderBuffer(), offset
        if offset == 0:
            write_prefix({}, out)
        for index, message in enumerate(messages, offset + 1):
            loop_context = {
                "index": index,
                "first": index == 1,
                "last": index == total,
                "length": total,
            }
            write_body({loop_var: message, "loop": loop_context}, out)
        if index == total:
            write_suffix({}, out)
        return out

    return render


def parse_template(source: str) -> list[Node]:
    """Parse a template into a syntax tree."""
    return _parse_block(_scan(source), closers=())[0]


def _scan(source: str) -> Iterator[tuple[str, str]]:
    """Tokenize a template into ``(keyword, content)`` pairs; literal text has an empty keyword."""
    segments = ["", *_TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(segments[0::2], segments[1::2], segments[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "", text.rstrip() if tag[2:3] == "-" else text
        tag_body = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "{{", tag_body
        elif tag.startswith("{%"):
            keyword, *rest = tag_body.split(maxsplit=1) or [tag]
            yield keyword, "".join(rest)


def _parse_block(
    tokens: Iterator[tuple[str, str]], closers: tuple[str, ...]
) -> tuple[list[Node], str, str]:
    """Parse up to one of ``closers``; return the nodes, that keyword and the rest of its tag."""
    nodes: list[Node] = []
    for keyword, rest in tokens:
        if keyword in closers:
            return nodes, keyword, rest
        match keyword, rest.split():
            case "", _:
                nodes.append(TextNode(rest))
            case "{{", _:
                nodes.append(OutputNode(_parse_expression(rest)))
            case "if", _:
                nodes.append(_parse_if(tokens, rest))
            case "generation", []:
                nodes.append(
                    GenerationNode(_parse_block(tokens, ("endgeneration",))[0])
                )
            case "for", [name, "in", "messages"] if not closers:
                nodes.append(ForNode(name, _parse_block(tokens, ("endfor",))[0]))
            case _:
                raise TemplateError(f"unexpected tag: {keyword} {rest}")
    if closers:
        raise TemplateError(f"{closers[-1]} is missing")
    return nodes, "", ""


def _parse_if(tokens: Iterator[tuple[str, str]], test: str) -> IfNode:
    then, closer, rest = _parse_block(tokens, ("elif", "else", "endif"))
    if closer == "elif":
        return IfNode(_parse_expression(test), then, [_parse_if(tokens, rest)])
    otherwise = _parse_block(tokens, ("endif",))[0] if closer == "else" else []
    return IfNode(_parse_expression(test), then, otherwise)


def _parse_expression(source: str) -> ast.expr:
    try:
        return ast.parse(source, mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source!r}") from error


def fold_constants(nodes: list[Node], constants: Mapping[str, Any]) -> list[Node]:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text nodes."""
    folded: list[Node] = []
    for node in nodes:
        for simplified in _fold_node(node, constants):
            if (
                isinstance(simplified, TextNode)
                and folded
                and isinstance(folded[-1], TextNode)
            ):
                folded[-1] = TextNode(folded[-1].text + simplified.text)
            elif simplified != TextNode(""):
                folded.append(simplified)
    return folded


def _fold_node(node: Node, constants: Mapping[str, Any]) -> list[Node]:
    match node:
        case OutputNode(value):
            value = _ConstantFolder(constants).visit(value)
            return [
                (
                    TextNode(str(value.value))
                    if isinstance(value, ast.Constant)
                    else OutputNode(value)
                )
            ]
        case IfNode(test, then, otherwise):
            test = _ConstantFolder(constants).visit(test)
            if isinstance(test, ast.Constant):
                return fold_constants(then if test.value else otherwise, constants)
            return [
                IfNode(
                    test,
                    fold_constants(then, constants),
                    fold_constants(otherwise, constants),
                )
            ]
        case GenerationNode(body):
            return [GenerationNode(fold_constants(body, constants))]
        case ForNode(name, body):
            unshadowed = {
                key: value
                for key, value in constants.items()
                if key not in (name, "loop")
            }
            return [ForNode(name, fold_constants(body, unshadowed))]
    return [node]


class _ConstantFolder(ast.NodeTransformer):
    """Replaces each subexpression that depends only on constants with its value."""

    def __init__(self, constants: Mapping[str, Any]):
        self._constants = constants

    def visit(self, node: ast.AST) -> ast.AST:
        if isinstance(node, ast.Name) and node.id in self._constants:
            return ast.Constant(self._constants[node.id])
        node = self.generic_visit(node)
        names = {
            subnode.id for subnode in ast.walk(node) if isinstance(subnode, ast.Name)
        }
        if (
            isinstance(node, ast.Name)
            or not isinstance(node, ast.expr)
            or names - set(FUNCTIONS)
        ):
            return node
        try:
            return ast.Constant(_compile_expression(node, {})({}))
        except (TypeError, ArithmeticError) as error:
            raise TemplateError(f"cannot work out {ast.unparse(node)}") from error


def _compile_expression(
    node: ast.expr, fields: Mapping[str, tuple[str, ...]]
) -> Callable[[Scope], Any]:
    """Compile an expression to a closure. The sandbox allows only the cases matched here."""

    def compile_call(
        function: Callable[..., Any], *operands: ast.expr
    ) -> Callable[[Scope], Any]:
        evaluators = [_compile_expression(operand, fields) for operand in operands]
        return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])

    match node:
        case ast.Constant(value):
            return lambda scope: value
        case ast.Attribute(ast.Name(name), key) if key in fields.get(name, ()):
            return lambda scope: scope[name][key]
        case ast.List(items) | ast.Tuple(items):
            return compile_call(lambda *values: values, *items)
        case ast.Call(ast.Name(name), [argument], []) if name in FUNCTIONS:
            return compile_call(FUNCTIONS[name], argument)
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return compile_call(_OPERATORS[type(op)], operand)
        case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if type(op) in _OPERATORS:
            return compile_call(_OPERATORS[type(op)], a, b)
        case ast.BoolOp(op, [first, *rest]):
            left = _compile_expression(first, fields)
            right = _compile_expression(
                ast.BoolOp(op, rest) if rest[1:] else rest[0], fields
            )
            if isinstance(op, ast.And):
                return lambda scope: left(scope) and right(scope)
            return lambda scope: left(scope) or right(scope)
        case ast.IfExp(test, then, otherwise):
            condition, if_true, if_false = (
                _compile_expression(expr, fields) for expr in (test, then, otherwise)
            )
            return lambda scope: if_true(scope) if condition(scope) else if_false(scope)
    raise TemplateError(f"unknown or not allowed: {ast.unparse(node)}")


def _compile_nodes(nodes: list[Node], fields: Mapping[str, tuple[str, ...]]) -> Writer:
    writers = [_compile_node(node, fields) for node in nodes]

    def write(scope: Scope, out: RenderBuffer) -> None:
        for writer in writers:
            writer(scope, out)

    return write


def _compile_node(node: Node, fields: Mapping[str, tuple[str, ...]]) -> Writer:
    match node:
        case TextNode(text):
            return lambda scope, out: out.write(text)
        case OutputNode(value):
            evaluate = _compile_expression(value, fields)
            return lambda scope, out: out.write(str(evaluate(scope)))
        case IfNode(test, then, otherwise):
            condition = _compile_expression(test, fields)
            if_true = _compile_nodes(then, fields)
            if_false = _compile_nodes(otherwise, fields)
            return lambda scope, out: (if_true if condition(scope) else if_false)(
                scope, out
            )
    write_body = _compile_nodes(node.body, fields)

    def write_generation(scope: Scope, out: RenderBuffer) -> None:
        start = out.length
        num_prior_spans = len(out.marks)
        write_body(scope, out)
        out.marks[num_prior_spans:] = [(start, out.length)]

    return write_generation
