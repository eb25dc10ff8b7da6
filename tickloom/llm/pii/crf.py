"""A skip-chain conditional random field (Sutton and McCallum, 2004) with loopy belief propagation.

Adjacent tokens share a potential that depends on their separator, and repeated tokens share one
that is independent of distance. A name identified from context in one sentence is therefore
recognised throughout the document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickloom.llm.pii.patterns import Span
from tickloom.llm.pii.token_graph import LinkType, TokenGraph, build_chain_graph

_SWEEPS, _ANCHOR_SWEEPS = 6, 2
_LEARNING_RATE, _MOMENTUM = 0.25, 0.8
_ANCHOR_UPDATE_INTERVAL = 15
_L1_PENALTY = 3.0
_MIN_FEATURE_COUNT = 8


@dataclass(frozen=True)
class SkipChainCrf:
    """A skip-chain CRF entity tagger. Label 0 is "no entity", and label n is `kinds[n - 1]`.

    `weights` has a row per label and a column per key of the sorted `feature_keys`, plus a zero
    column for unknown features. `potentials` has a matrix of log-potentials per `LinkType`.
    """

    kinds: tuple[str, ...]
    feature_keys: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    def find(
        self, texts: Sequence[str], min_probability: float = 0.75
    ) -> list[list[Span]]:
        """Return the entity spans of each text.

        An entity is a run of tokens on one line that share a label, each with a probability of at
        least `min_probability`.
        """
        graph = build_chain_graph(texts)
        evidence = self.evidence(self.columns(graph))
        beliefs, _ = propagate_beliefs(
            evidence, self.with_skip_links(graph, evidence), self.potentials
        )
        labels = np.where(
            beliefs.max(axis=0) >= min_probability, beliefs.argmax(axis=0), 0
        )
        _, next_nodes = graph.ends[:, graph.links < LinkType.LINE_BREAK]
        is_continuation = np.zeros(len(labels) + 1, bool)
        is_continuation[next_nodes] = labels[next_nodes] == labels[next_nodes - 1]

        spans = [[] for _ in texts]
        first_nodes, last_nodes = (
            np.flatnonzero((labels > 0) & ~c)
            for c in (is_continuation[:-1], is_continuation[1:])
        )
        for first, last in zip(first_nodes, last_nodes, strict=True):
            start = int(graph.start[first])
            end = int(graph.end[last])
            spans[graph.document[first]].append(
                Span(self.kinds[labels[first] - 1], start, end)
            )
        return spans

    def columns(self, graph: TokenGraph) -> np.ndarray:
        """Return the column index in `weights` for each of the graph's features."""
        indices = np.searchsorted(self.feature_keys, graph.features)
        is_known = np.append(self.feature_keys, np.uint64(0))[indices] == graph.features
        return np.where(is_known, indices, len(self.feature_keys))

    def evidence(self, columns: np.ndarray) -> np.ndarray:
        """Compute the unary log-potential of each label and node from the node's features."""
        return sum(self.weights.take(template, axis=1) for template in columns)

    def with_skip_links(
        self, chain_graph: TokenGraph, evidence: np.ndarray
    ) -> TokenGraph:
        """Add skip links, anchoring each repeated token where it is most likely an entity."""
        beliefs, _ = propagate_beliefs(
            evidence, chain_graph, self.potentials, _ANCHOR_SWEEPS
        )
        return chain_graph.with_skip_links(doubt=beliefs[0])


def propagate_beliefs(
    evidence: np.ndarray,
    graph: TokenGraph,
    potentials: np.ndarray,
    sweeps: int = _SWEEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run synchronous sum-product message passing over all links.

    Returns each node's label marginals and the cavity distributions at both ends of each link,
    which exclude the link's own message. The number of sweeps is fixed, so results do not depend on
    batching. An anchor averages the messages from its repeats: they are not independent, and their
    count alone must neither create an entity nor outweigh the sentence that introduces one.
    """
    is_skip = graph.links >= LinkType.SAME_TOKEN
    repeat_counts = np.bincount(graph.ends[0], is_skip)[graph.ends[0]]
    link_weights = 1 / np.where(is_skip, repeat_counts, 1).astype(evidence.dtype)
    factors = np.exp(potentials)
    link_slices = _link_type_slices(graph)
    incoming = np.zeros((2, len(evidence), len(graph.links)), evidence.dtype)
    logits = evidence
    for _ in range(sweeps):
        endpoint_logits = np.stack([logits.take(nodes, axis=1) for nodes in graph.ends])
        cavities = _softmax(endpoint_logits - incoming)
        for factor, links in zip(factors, link_slices, strict=True):
            incoming[0, :, links] = (
                np.log(factor @ cavities[1, :, links]) * link_weights[links]
            )
            incoming[1, :, links] = np.log(factor.T @ cavities[0, :, links])
        logits = evidence.copy()
        for nodes, messages in zip(graph.ends, incoming, strict=True):
            logits += _sum_by(nodes, messages, logits.shape[1])
    return _softmax(logits), cavities


def fit_crf(
    texts: Sequence[str], spans: Sequence[Sequence[Span]], steps: int
) -> SkipChainCrf:
    """Fit a CRF by penalised maximum likelihood, approximating expectations by belief propagation.

    The first steps use only the chain graph. After that, anchors are reselected periodically.
    """
    chain_graph = build_chain_graph(texts)
    kinds = tuple(sorted({span.kind for doc_spans in spans for span in doc_spans}))
    n_labels = len(kinds) + 1
    targets = np.eye(n_labels, dtype=np.float32)[
        :, _encode_labels(chain_graph, spans, kinds)
    ]
    keys, counts = np.unique(chain_graph.features, return_counts=True)
    keys = keys[counts >= _MIN_FEATURE_COUNT]
    weights = np.zeros((n_labels, len(keys) + 1), np.float32)
    model = SkipChainCrf(
        kinds, keys, weights, np.zeros((len(LinkType), n_labels, n_labels), np.float32)
    )

    columns = model.columns(chain_graph)
    graph = chain_graph
    update_weights = _make_adagrad_optimizer(weights[:, :-1])
    update_potentials = _make_adagrad_optimizer(model.potentials)
    for step in range(1, steps + 1):
        evidence = model.evidence(columns)
        beliefs, cavities = propagate_beliefs(evidence, graph, model.potentials)
        errors = targets - beliefs
        update_weights(
            sum(_sum_by(template, errors, len(keys) + 1) for template in columns)[
                :, :-1
            ]
        )
        update_potentials(
            _pairwise_gradient(graph, targets, cavities, model.potentials)
        )
        if step % _ANCHOR_UPDATE_INTERVAL == 0:
            graph = model.with_skip_links(chain_graph, evidence)
    return model


def _make_adagrad_optimizer(params: np.ndarray) -> Callable[[np.ndarray], None]:
    """Return an in-place gradient ascent step for `params`, using AdaGrad with momentum.

    An L1 penalty keeps a parameter at zero unless the data clearly support it. Without it, the
    model would overfit to incidental words around mentions that have no real cue.
    """
    squared_grad_sum = np.ones_like(params)
    prev_params = params.copy()

    def update(gradient: np.ndarray) -> None:
        squared_grad_sum[:] += gradient**2
        rate = _LEARNING_RATE / np.sqrt(squared_grad_sum)
        updated = params + _MOMENTUM * (params - prev_params) + rate * gradient
        prev_params[:] = params
        params[:] = np.sign(updated) * np.maximum(
            np.abs(updated) - rate * _L1_PENALTY, 0
        )

    return update


def _encode_labels(
    graph: TokenGraph, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    labels = np.zeros(len(graph.document), int)
    bounds = np.searchsorted(graph.document, range(len(spans) + 1))
    for (first, stop), doc_spans in zip(pairwise(bounds), spans, strict=True):
        for kind, start, end in doc_spans:
            low, high = first + np.searchsorted(graph.start[first:stop], [start, end])
            labels[low:high] = kinds.index(kind) + 1
    return labels


def _link_type_slices(graph: TokenGraph) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise(np.searchsorted(graph.links, range(len(LinkType) + 1)))
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-2, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-2, keepdims=True)


def _sum_by(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.stack([np.bincount(group_ids, row, n_groups) for row in values])


def _pairwise_gradient(
    graph: TokenGraph, targets: np.ndarray, cavities: np.ndarray, potentials: np.ndarray
) -> np.ndarray:
    """Return observed minus expected counts for each link type and label pair."""
    gradients = []
    for links, factor in zip(_link_type_slices(graph), np.exp(potentials), strict=True):
        observed_first, observed_second = (
            targets[:, nodes] for nodes in graph.ends[:, links]
        )
        first, second = cavities[:, :, links]
        normaliser = (first * (factor @ second)).sum(axis=0)
        gradients.append(
            observed_first @ observed_second.T
            - factor * ((first / normaliser) @ second.T)
        )
    return np.stack(gradients)
