"""Find the minimum-cost edits that make messages match the role grammar, using GLR parsing.

All candidate repairs are parsed at once on a graph-structured stack (Tomita 1985). Besides shifting
a message unchanged, the parser may delete it, shift it with a different role, or insert a missing
message. Stacks with the same top share one node, and each edge keeps only its best repair, ordered
by cost and then edit script, so the graph size depends on the grammar and not on the input length.

A chunk of messages may begin and end in the middle of a conversation. It is then parsed from every
reachable stack, and the caller composes the results of adjacent chunks.
"""

from dataclasses import dataclass
from typing import NamedTuple

# Terminals are the initials of system, user and assistant. The rules are only left-recursive, so
# the set of reachable stacks is finite.
END = "$"
RULES = (
    ("chat", (END,)),
    ("chat", ("talk", END)),
    ("talk", ("exchange",)),
    ("talk", ("s", "exchange")),
    ("talk", ("talk", "exchange")),
    ("exchange", ("u", "a")),
)
NEW_ROLES = {"u": "user", "a": "assistant"}
BLANK, DUPLICATE, TRUNCATED = "bdt"
NO_ROLE = "-"

# A state is a set of LR(0) items: (rule index, dot position).
State = frozenset[tuple[int, int]]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a truncated message that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no cost can be negative"
            )


class Repair(NamedTuple):
    """An edit script and its total cost.

    ``audit`` has one letter per edit (Keep, Rerole, Delete, Insert), and ``roles`` has the role
    that each edit produces.
    """

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, other: "Repair") -> "Repair":
        return Repair(
            self.cost + other.cost, self.audit + other.audit, self.roles + other.roles
        )


class Node(NamedTuple):
    """A node of the graph-structured stack. Stacks that contain it share the nodes ``below``."""

    state: State
    below: "Node | None"


# Maps each top state to the nodes directly below it, with the best repair for each of those edges.
StackTops = dict[State, dict[Node | None, Repair]]


class RoleParser:
    """GLR parser with integer stack ids. A full conversation goes from ``START`` to ``ACCEPTED``."""

    START, ACCEPTED = 0, -1

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._moves = {}
        self._reductions = {}
        start_state = _closure(
            {(rule, 0) for rule, (lhs, _) in enumerate(RULES) if lhs == "chat"}
        )
        self._add_state(start_state)
        self._stacks = [Node(start_state, None)]
        for stack in self._stacks:
            reached: StackTops = {}
            for role in "sua":
                self._shift(reached, stack, role, Repair())
            self._stacks += [
                new for new, _ in _list_stacks(reached) if new not in self._stacks
            ]

    @property
    def stack_numbers(self) -> range:
        return range(len(self._stacks))

    def repairs(self, roles: str, faults: str, start_stack: int) -> dict[int, Repair]:
        """Return the best repair of the messages from ``start_stack`` to each reachable stack.

        Insertions are attached to the message that follows them. Except at ``ACCEPTED``, no edit
        script is therefore a prefix of another, and appending edits preserves their order.
        """
        state, below = self._stacks[start_stack]
        tops = {state: {below: Repair()}}
        for role, fault in zip(roles, faults):
            tops = self._consume(self._with_insertions(tops), role, fault)
        best = {
            self._stacks.index(stack): repair for stack, repair in _list_stacks(tops)
        }
        expanded = _list_stacks(self._with_insertions(tops))
        accepted = min(
            repair for stack, repair in expanded if (stack.state, END) in self._moves
        )
        return best | {self.ACCEPTED: accepted}

    def _consume(self, tops: StackTops, role: str, fault: str) -> StackTops:
        penalty = self._costs.truncated if fault == TRUNCATED else 0
        rerole_cost = self._costs.rerole + penalty
        deletion = Repair(self._costs.delete, "D", NO_ROLE)
        shifts = [
            Repair(penalty, "K", role),
            *(Repair(rerole_cost, "R", new) for new in NEW_ROLES),
        ]
        next_tops: StackTops = {}
        for stack, repair in _list_stacks(tops):
            _merge_stack(next_tops, stack, repair.then(deletion))
            for edit in () if fault in (BLANK, DUPLICATE) else shifts:
                self._shift(next_tops, stack, edit.roles, repair.then(edit))
        return next_tops

    def _with_insertions(self, tops: StackTops) -> StackTops:
        """Shift insertions in place until no edge improves, since they consume no input."""
        pending = _list_stacks(tops)
        while pending:
            stack, repair = pending.pop()
            for role in NEW_ROLES:
                extended = repair.then(Repair(self._costs.insert, "I", role))
                if improved := self._shift(tops, stack, role, extended):
                    pending.append((improved, extended))
        return tops

    def _shift(
        self, tops: StackTops, stack: Node, symbol: str, repair: Repair
    ) -> Node | None:
        """Shift, reduce, and merge into ``tops``. Return the new stack if ``repair`` improves it."""
        state = self._moves.get((stack.state, symbol))
        if state in self._reductions:
            lhs, rhs = self._reductions[state]
            for _ in rhs[1:]:
                stack = stack.below
            return self._shift(tops, stack, lhs, repair)
        return state and _merge_stack(tops, Node(state, stack), repair)

    def _add_state(self, state: State) -> None:
        """Register the LR(0) transitions and reductions reachable from ``state``."""
        for rule, dot in state:
            lhs, rhs = RULES[rule]
            if dot == len(rhs):
                if lhs != "chat":
                    self._reductions[state] = lhs, rhs
            elif (state, rhs[dot]) not in self._moves:
                kernel = {
                    (r, pos + 1)
                    for r, pos in state
                    if _get_next_symbol(r, pos) == rhs[dot]
                }
                self._moves[state, rhs[dot]] = _closure(kernel)
                self._add_state(_closure(kernel))


def _list_stacks(tops: StackTops) -> list[tuple[Node, Repair]]:
    return [
        (Node(top, below), repair)
        for top in tops
        for below, repair in tops[top].items()
    ]


def _merge_stack(tops: StackTops, stack: Node, repair: Repair) -> Node | None:
    edges = tops.setdefault(stack.state, {})
    if stack.below in edges and edges[stack.below] <= repair:
        return None
    edges[stack.below] = repair
    return stack


def _get_next_symbol(rule: int, dot: int) -> str | None:
    return (*RULES[rule][1], None)[dot]


def _closure(items: set[tuple[int, int]]) -> State:
    next_symbols = {_get_next_symbol(*item) for item in items}
    predicted = {
        (rule, 0) for rule, (lhs, _) in enumerate(RULES) if lhs in next_symbols
    }
    return frozenset(items) if predicted <= items else _closure(items | predicted)
