"""Detect recoverable suppressed cells in a district's table and find the fewest totals to withhold to protect them.

The table is modeled as a graph with a node for each sum and an edge for each unknown, connecting the two sums that
it appears in. A cell connects its school to its grade, a school total connects its school to the sum over schools,
a grade total connects its grade to the sum over grades, and the overall total connects those two sums. An unknown
can be recovered if and only if its edge is a bridge, meaning it lies on no cycle (Gusfield, 1988). Withholding a
total adds its edge.

Schools with the same suppressed grades and the same `has_total` flag share a suppression *pattern*. Two schools per
pattern are enough to represent any larger number, so the graph's size is bounded regardless of district size.
"""

from collections.abc import Hashable, Sequence
from itertools import combinations

N_GRADES = 6
# A set of district totals is a bitmask with one bit per grade, plus this bit for the overall total.
OVERALL = 1 << N_GRADES
OVER_SCHOOLS = "sum over schools"
OVER_GRADES = "sum over grades"

# The two endpoints, and whether the edge represents a cell rather than a total.
Edge = tuple[Hashable, Hashable, bool]


def _contract_cycles(edges: Sequence[Edge]) -> tuple[dict, list[Edge]]:
    """Contract all cycles. Return each node's 2-edge-connected component and the bridges between components."""
    adjacency: dict = {}
    for edge_id, (u, v, _) in enumerate(edges):
        adjacency.setdefault(u, []).append((v, edge_id))
        adjacency.setdefault(v, []).append((u, edge_id))
    preorder, components, stack = {}, {}, []

    def visit(node: Hashable, parent_edge_id: int) -> int:
        low_link = preorder[node] = len(preorder)
        stack.append(node)
        for neighbour, edge_id in adjacency[node]:
            if edge_id != parent_edge_id:
                low_link = min(
                    low_link,
                    (
                        preorder[neighbour]
                        if neighbour in preorder
                        else visit(neighbour, edge_id)
                    ),
                )
        while low_link == preorder[node] and node not in components:
            components[stack.pop()] = node
        return low_link

    for node in adjacency:
        if node not in preorder:
            visit(node, -1)
    contracted_edges = [
        (components[u], components[v], is_cell) for u, v, is_cell in edges
    ]
    return components, [edge for edge in contracted_edges if edge[0] != edge[1]]


def _total_edge(bit: int) -> Edge:
    return OVER_SCHOOLS if bit == OVERALL else bit, OVER_GRADES, False


def _build_edges(
    patterns: Sequence[dict], published: int
) -> tuple[list[Edge], list[tuple[Edge, int | dict]]]:
    """Return a table's edges and the candidate edges to add, each paired with its district total bit or pattern."""
    edges = []
    candidates = []
    covering_totals = {OVERALL}
    for pattern in patterns:
        grade_bits = [
            1 << index for index in range(N_GRADES) if pattern["hidden"] >> index & 1
        ]
        covering_totals.update(grade_bits)
        for school_index in range(min(pattern["n_schools"], 2)):
            school = (pattern["hidden"], pattern["has_total"], school_index)
            edges += [(school, grade_bit, True) for grade_bit in grade_bits]
            if pattern["has_total"]:
                candidates.append(((school, OVER_SCHOOLS, False), pattern))
            else:
                edges.append((school, OVER_SCHOOLS, False))
    edges += [
        _total_edge(bit) for bit in sorted(covering_totals) if not published & bit
    ]
    return edges, candidates + [
        (_total_edge(bit), bit) for bit in sorted(covering_totals) if published & bit
    ]


def _has_exposed_cell(edges: Sequence[Edge]) -> bool:
    return any(is_cell for _, _, is_cell in _contract_cycles(edges)[1])


def is_exposed(patterns: Sequence[dict], published: int) -> bool:
    """Return whether any suppressed cell can be recovered.

    Each pattern has the keys `hidden` (a bitmask of suppressed grades), `has_total` and `n_schools`.
    """
    return _has_exposed_cell(_build_edges(patterns, published)[0])


def fewest_totals(patterns: Sequence[dict], published: int) -> dict:
    """Find the smallest set of additional totals to withhold.

    Totals of schools with a single suppressed cell must always be withheld and are not included. In the result,
    `district_totals` is a bitmask of district totals, and `schools` lists the `hidden` bitmask of each pattern in
    which one school must withhold its total. After cycle contraction at most about a dozen distinct candidates
    remain, so subsets are searched exhaustively, smallest first.
    """
    edges, candidates = _build_edges(patterns, published)
    required_edges = [
        edge
        for edge, total in candidates
        if isinstance(total, dict) and total["hidden"].bit_count() == 1
    ]
    components, bridges = _contract_cycles(edges + required_edges)
    distinct_candidates = {}
    for (u, v, _), total in (
        candidate for candidate in candidates if candidate[0] not in required_edges
    ):
        distinct_candidates.setdefault(
            (components.get(u, u), components.get(v, v), False), total
        )

    subsets = (
        subset
        for size in range(len(distinct_candidates) + 1)
        for subset in combinations(distinct_candidates, size)
    )
    selected_totals = [
        distinct_candidates[edge]
        for edge in next(
            subset for subset in subsets if not _has_exposed_cell([*bridges, *subset])
        )
    ]
    return {
        "district_totals": sum(
            total for total in selected_totals if isinstance(total, int)
        ),
        "schools": [
            total["hidden"] for total in selected_totals if isinstance(total, dict)
        ],
    }
