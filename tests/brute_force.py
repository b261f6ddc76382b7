"""Brute-force reference implementations, with no batching, packing or variable elimination."""

import json
import math
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from operator import itemgetter

import numpy as np


def count_assignments(rows, variables):
    return (
        Counter(zip(*(map(itemgetter(variable), rows) for variable in variables)))
        if variables
        else {(): len(rows)}
    )


def cardinalities(rows):
    return [len(set(column)) for column in zip(*rows)]


def score(rows, x, base_vars, context_vars, sizes=None):
    sizes = sizes or cardinalities(rows)
    n_base = count_assignments(rows, base_vars)
    n_base_code = count_assignments(rows, [*base_vars, x])
    n_context = count_assignments(rows, context_vars)
    base_indices = [context_vars.index(variable) for variable in base_vars]
    chi_square = total = 0
    for cell, n in count_assignments(rows, [*context_vars, x]).items():
        base = tuple(cell[index] for index in base_indices)
        expected = math.floor(100 * (n_base_code[*base, cell[-1]] / n_base[base]) + 0.5)
        actual = math.floor(100 * (n / n_context[cell[:-1]]) + 0.5)
        chi_square += (actual - expected + 0.0001) ** 2 / (expected + 0.0001)
        total += actual
    combinations_count = math.prod(sizes[variable] for variable in [*context_vars, x])
    return (
        math.sqrt(chi_square / min(max(1, combinations_count - 1), total - 1))
        if total >= 2
        else None
    )


def search_log(rows, threshold=4.5, order=None):
    """Run backward elimination sequentially and return ``(child, candidate, given, score, kept)`` for each test."""
    order = list(order or range(len(rows[0])))
    sizes = cardinalities(rows)
    log = []
    for position, child in enumerate(order):
        given = sorted(order[:position])
        for candidate in order[:position]:
            base_vars = [variable for variable in given if variable != candidate]
            edge_score = score(rows, child, base_vars, given, sizes)
            keep_edge = edge_score is not None and edge_score >= threshold
            log.append((child, candidate, given, edge_score, keep_edge))
            given = given if keep_edge else base_vars
    return log


def zero_cell_log(rows, threshold=4.5):
    """Yield ``(child, candidate, given, observed_cells, zero_cells, score, kept)``, enumerating every zero cell."""
    domains = [set(column) for column in zip(*rows)]
    for child in range(len(domains)):
        given = list(range(child))
        for candidate in range(child):
            base_vars = [variable for variable in given if variable != candidate]
            n_base, n_context, cell_counts = (
                count_assignments(rows, [*base_vars, *extra_vars])
                for extra_vars in ([], [candidate], [candidate, child])
            )
            chi_square = total = num_cells = 0
            for (*values, code), n_pair in count_assignments(
                rows, [*base_vars, child]
            ).items():
                expected = math.floor(100 * (n_pair / n_base[*values]) + 0.5)
                for context in ((*values, value) for value in domains[candidate]):
                    observed_count = cell_counts.get((*context, code))
                    actual = (
                        math.floor(100 * (observed_count / n_context[context]) + 0.5)
                        if observed_count
                        else 0
                    )
                    chi_square += (actual - expected + 0.0001) ** 2 / (
                        expected + 0.0001
                    )
                    total, num_cells = total + actual, num_cells + 1
            combinations_count = math.prod(
                len(domains[variable]) for variable in [*given, child]
            )
            edge_score = math.sqrt(
                chi_square / min(max(1, combinations_count - 1), total - 1)
            )
            yield child, candidate, given, len(cell_counts), num_cells - len(
                cell_counts
            ), edge_score, edge_score >= threshold
            given = given if edge_score >= threshold else base_vars


@cache
def _learn_graph(rows):
    graph = [{} for _ in rows[0]]
    for child, candidate, _, edge_score, keep_edge in search_log(rows):
        if keep_edge:
            graph[child][candidate] = edge_score
    return graph


def learn(rows):
    """Learn the graph structure and return ``{parent: score}`` for each node."""
    return _learn_graph(tuple(sorted(rows)))


def to_parent_rows(graph):
    return [
        (node, *edge)
        for node, parent_scores in enumerate(graph)
        for edge in parent_scores.items() or [(None, None)]
    ]


def compute_joint_probabilities(rows, graph):
    probabilities = dict.fromkeys(rows, 1.0)
    for node, parents in enumerate(graph):
        n_family = count_assignments(rows, [*parents, node])
        n_parents = count_assignments(rows, list(parents))
        for row in probabilities:
            parent_values = tuple(row[parent] for parent in parents)
            probabilities[row] *= (
                n_family[*parent_values, row[node]] / n_parents[parent_values]
            )
    return probabilities


def compute_pipeline_odds(rows, noise=1):
    """Yield ``(assignment, probability, empirical, odds)`` from a learned graph, marginalizing out the first ``noise`` variables."""
    marginals = defaultdict(Counter)
    empirical_counts = Counter(row[noise:] for row in rows)
    for row, probability in compute_joint_probabilities(rows, learn(rows)).items():
        marginals[row[noise:-1]][row[-1]] += probability
    for given, targets in marginals.items():
        for target, probability in targets.items():
            other_probability = sum(
                other for value, other in targets.items() if value != target
            )
            odds = probability / other_probability if other_probability else math.inf
            yield ",".join(map(str, (*given, target))), probability, empirical_counts[
                *given, target
            ] / len(rows), odds


def find_best_parents(rows, node):
    sizes = cardinalities(rows)

    def compute_bic(parents):
        n_parents = count_assignments(rows, parents)
        log_likelihood = math.fsum(
            n * math.log(n / n_parents[cell[:-1]])
            for cell, n in count_assignments(rows, [*parents, node]).items()
        )
        return log_likelihood - math.log(len(rows)) / 2 * (sizes[node] - 1) * math.prod(
            sizes[parent] for parent in parents
        )

    scored_parent_sets = [
        (parents, compute_bic(parents))
        for size in range(node + 1)
        for parents in combinations(range(node), size)
    ]
    best_bic = max(bic for _, bic in scored_parent_sets)
    return next(
        (parents, bic)
        for parents, bic in scored_parent_sets
        if best_bic - bic <= 1e-12 * abs(best_bic)
    )


def mutual_information(rows, x, y):
    x_counts = count_assignments(rows, [x])
    y_counts = count_assignments(rows, [y])
    total = len(rows)
    joint_counts = count_assignments(rows, [x, y]).items()
    return math.fsum(
        n / total * math.log(n * total / (x_counts[(a,)] * y_counts[(b,)]))
        for (a, b), n in joint_counts
    )


def maximum_spanning_tree(rows):
    """Yield ``(node, parent, weight)`` edges using Prim's algorithm, rooted at the last variable."""
    width = len(rows[0])
    weights = {
        frozenset(pair): mutual_information(rows, *pair)
        for pair in combinations(range(width), 2)
    }
    visited = [width - 1]
    while len(visited) < width:
        crossing_edges = (
            (node, parent)
            for node in range(width)
            if node not in visited
            for parent in visited
        )
        node, parent = max(crossing_edges, key=lambda pair: weights[frozenset(pair)])
        visited.append(node)
        yield node, parent, weights[frozenset((node, parent))]


def expectation_maximisation(rows, graph, iterations):
    """Run EM over a dense array of all assignments and yield ``(node, parent_values, code, weight, probability)``."""
    domains = [sorted(set(column) - {None}) for column in zip(*rows)]
    joint = np.ones([len(domain) for domain in domains])
    for _ in range(iterations):
        expected_counts = np.zeros_like(joint)
        for row, n in Counter(rows).items():
            completions = tuple(
                slice(None) if code is None else domain.index(code)
                for code, domain in zip(row, domains)
            )
            expected_counts[completions] += (
                n * joint[completions] / joint[completions].sum()
            )
        joint, tables = np.ones_like(joint), []
        for node, parents in enumerate(graph):
            weight = expected_counts.sum(
                tuple(set(range(len(graph))) - {node, *parents}), keepdims=True
            )
            cpt = np.divide(
                weight,
                weight.sum(node, keepdims=True),
                out=np.zeros_like(weight),
                where=weight > 0,
            )
            joint = joint * cpt
            tables.append((weight, cpt))
    for node, (weight, cpt) in enumerate(tables):
        for index in zip(*weight.nonzero()):
            parent_values = [domains[parent][index[parent]] for parent in graph[node]]
            yield node, parent_values, domains[node][index[node]], float(
                weight[index]
            ), float(cpt[index])


def ancestors(graph, node):
    """Return a node's ancestors, including itself only if it is on a cycle. ``graph`` maps nodes to parents."""
    visited, stack = set(), [node]
    while stack:
        unvisited = set(graph.get(stack.pop(), ())) - visited
        visited |= unvisited
        stack.extend(unvisited)
    return visited


def d_separated(graph, source, targets, given):
    """Check d-separation by searching all simple paths, traversing edges in either direction."""
    given_and_ancestors = set(given).union(*(ancestors(graph, node) for node in given))

    def has_active_path(path):
        if len(path) > 2:
            before, middle, after = path[-3:]
            is_collider = before in graph[middle] and after in graph[middle]
            if middle not in given_and_ancestors if is_collider else middle in given:
                return False
        neighbours = (
            node for node in graph if node in graph[path[-1]] or path[-1] in graph[node]
        )
        return path[-1] in targets or any(
            has_active_path([*path, node]) for node in neighbours if node not in path
        )

    return not has_active_path([source])


def parse_node(line):
    """Parse a JSON model line into its five fields, or return ``None`` if it is invalid."""
    try:
        record = json.loads(line, parse_constant=int)
        node_idx, cardinality, name, parents, scores = (
            record[f"_{key}"] for key in range(1, 6)
        )
    except (ValueError, KeyError, TypeError):
        return None
    is_valid = (
        type(name) is str
        and type(parents) is type(scores) is list
        and len(parents) == len(scores)
        and all(
            type(value) is int and -(2**31) <= value < 2**31
            for value in [node_idx, cardinality, *parents]
        )
        and all(type(value) in (int, float) for value in scores)
    )
    return (
        (node_idx, cardinality, name, parents, [float(value) for value in scores])
        if is_valid
        else None
    )


def chi_square_upper_tail(chi_square, dof):
    """Return the p-value as a finite sum for integer degrees of freedom (Abramowitz and Stegun, 26.4.4 and 26.4.5)."""
    x, start = chi_square / 2, dof % 2 / 2
    terms = (
        math.exp((start + k) * math.log(x) - x - math.lgamma(start + k + 1))
        for k in range(int(dof) // 2)
    )
    return math.fsum(terms) + (math.erfc(math.sqrt(x)) if start else 0)
