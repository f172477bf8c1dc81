"""Gradient-boosted regression trees with squared loss (Chen and Guestrin 2016).

The monthly samples of all series in a block are concatenated. ``order`` holds their indices once
per feature, grouped by node and sorted by that feature within each node, so one cumulative sum
scores every candidate split of every node. Splitting is a stable partition that moves all left
children before all right children, which preserves the sort order.
"""

import numpy as np

# Residuals are quantised to integer multiples of this fraction of a series' scale. Sums are then
# exact, so splits that separate the same samples tie exactly and the first feature is always chosen.
RESIDUAL_QUANTUM = 2.0**-32
FEATURE_DECIMALS = 9


def boost(
    residuals: np.ndarray, features: np.ndarray, lengths: np.ndarray, spec: dict
) -> tuple[np.ndarray, ...]:
    """Fit the trees; return fitted values and each series' split features, thresholds and leaves."""
    features, predictions = np.round(features, FEATURE_DECIMALS), np.zeros_like(
        residuals
    )
    series_ids = np.repeat(np.arange(len(lengths)), lengths)
    initial_order = np.stack([np.lexsort((column, series_ids)) for column in features])
    has_ties = _find_tied_values(features, initial_order).any()

    n_internal_nodes = 2 ** spec["depth"] - 1
    penalty = spec["leaf_penalty"]
    split_features = np.zeros((len(lengths), spec["trees"], n_internal_nodes), np.int32)
    split_values = np.full(split_features.shape, np.inf)
    leaves = np.zeros((len(lengths), spec["trees"], n_internal_nodes + 1))
    for tree in range(spec["trees"]):
        quantised = np.round((residuals - predictions) / RESIDUAL_QUANTUM).astype(
            np.int64
        )
        # Series index, heap index and sample count of each node at the current level.
        node_series = np.arange(len(lengths))
        node = np.zeros_like(lengths)
        size = lengths
        order = initial_order
        for levels_left in reversed(range(spec["depth"])):
            start = size.cumsum() - size
            tie_mask = _find_tied_values(features, order) if has_ties else None
            best_feature, left_size = _find_best_splits(
                quantised.take(order), tie_mask, start, size, penalty
            )
            # A node with no gain keeps its infinite threshold, so all of its samples go left.
            is_split = left_size < size
            split_pos, feature = (start + left_size)[is_split], best_feature[is_split]
            below, above = (
                features[feature, order[feature, pos]]
                for pos in (split_pos - 1, split_pos)
            )
            split_features[node_series, tree, node] = best_feature
            split_values[node_series[is_split], tree, node[is_split]] = (
                below + above
            ) / 2

            goes_left = _get_left_child_mask(
                order, best_feature, start + left_size, size
            )
            # Leaves are not split further, so the last level needs only one feature's ordering.
            order = _partition_by_split(order if levels_left else order[:1], goes_left)
            node_series = np.concatenate([node_series, node_series[is_split]])
            node = np.concatenate([2 * node + 1, 2 * node[is_split] + 2])
            size = np.concatenate([left_size, (size - left_size)[is_split]])
        total = (
            np.add.reduceat(quantised[order[0]], size.cumsum() - size)
            * RESIDUAL_QUANTUM
        )
        leaves[node_series, tree, node - n_internal_nodes] = value = (
            spec["learning_rate"] * total / (size + penalty)
        )
        predictions[order[0]] += np.repeat(value, size)
    tree_arrays = (
        array.reshape(len(lengths), -1)
        for array in (split_features, split_values, leaves)
    )
    return predictions, *tree_arrays


def _find_tied_values(features, order):
    """Flag positions where the next sample has the same feature value, so no split is possible."""
    return np.diff(np.take_along_axis(features, order, axis=1), append=np.inf) == 0


def _find_best_splits(residuals, tie_mask, start, size, penalty):
    """Return each node's best feature and left child size (the full size if no split has gain)."""
    cumsums = residuals.cumsum(axis=1, out=residuals)
    end_cumsum = cumsums[0, start + size - 1]
    total = np.diff(end_cumsum, prepend=0)
    node = np.repeat(np.arange(len(size)), size)
    left_size = np.arange(1, len(node) + 1) - start.take(node)
    weight = 1 / np.maximum(np.arange(size.max() + 1) + penalty, 1)
    left_weight = weight.take(left_size)
    right_weight = weight.take(size.take(node) - left_size)
    start_cumsum, end_cumsum = (end_cumsum - total).take(node), end_cumsum.take(node)

    def score_splits(cumsum, idx=slice(None)):
        left = (cumsum - start_cumsum[idx]).astype(float)
        right = (end_cumsum[idx] - cumsum).astype(float)
        for side, side_weight in ((left, left_weight), (right, right_weight)):
            side *= side
            side *= side_weight[idx]
        return np.add(left, right, out=left)

    if tie_mask is not None:
        cumsums = np.where(tie_mask, np.nan, cumsums)
    # The score is convex in the cumulative sum, so only its min and max over features need scoring.
    scores = np.fmax(
        score_splits(np.fmax.reduce(cumsums)), score_splits(np.fmin.reduce(cumsums))
    )
    scores[start + size - 1] = 0
    best_score = np.fmax.reduceat(scores, start)
    best_score[best_score <= np.square(total * 1.0) / (size + penalty)] = np.inf

    [best_idx] = np.nonzero(scores == best_score[node])
    best_feature = (
        score_splits(cumsums.take(best_idx, axis=1), best_idx) == scores[best_idx]
    ).argmax(axis=0)
    encoded_split = np.where(np.isinf(best_score), size, np.iinfo(int).max)
    np.minimum.at(
        encoded_split,
        node[best_idx],
        best_feature * (len(node) + 1) + left_size[best_idx],
    )
    return np.divmod(encoded_split, len(node) + 1)


def _get_left_child_mask(order, split_feature, left_end, size):
    positions = np.arange(order.shape[1])
    split_feature_order = order.take(
        np.repeat(split_feature * len(positions), size) + positions
    )
    goes_left = np.empty(len(positions), bool)
    goes_left[split_feature_order] = positions < np.repeat(left_end, size)
    return goes_left


def _partition_by_split(order, goes_left):
    """Stably partition ``order``. ``compress`` is branchless, so far faster than mask indexing."""
    left_mask = goes_left.take(order).ravel()
    return np.hstack(
        [
            order.compress(mask).reshape(len(order), -1)
            for mask in (left_mask, ~left_mask)
        ]
    )
