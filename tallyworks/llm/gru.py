"""A gated recurrent unit (GRU) language model with a class-factored softmax.

The next symbol's probability is P(class) * P(symbol | class). Classes are ranges of symbols sorted by frequency,
with smaller classes for frequent symbols, so prediction cost scales with the square root of the vocabulary size.

Within a time step, arrays have shape (units, batch), so each gate is a contiguous block. Work is done in chunks
that fit in the CPU cache.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from tallyworks.llm.tasks import lengths_to_offsets, slice_by_key

Weights = dict[str, np.ndarray]
_SCORING_WINDOW = 32_768
_SCORING_BATCH_SIZE = 1024
_LOGITS_PER_BATCH = 32_768
# Adding this to a float32 rounds it to the nearest integer, which ends up in the low mantissa bits.
_ROUNDING_BIAS = 1.5 * 2**23
# For |f| <= 0.5, 2 ** f is proportional to f / ((f - A) * f + B) + C, with a relative error below 1e-6.
_POWER_A = 8.677822
_POWER_B = 25.039058
_POWER_C = 0.05761814


@dataclass(frozen=True)
class Network:
    """GRU parameters: named ``weights``, class start offsets ending in the output vocabulary size, and the EOS id.

    The end-of-sequence (EOS) symbol ``end`` is also the first input of each text, and resets the hidden state. The
    input vocabulary may be larger than the output vocabulary: every symbol has its own embedding, and
    ``predicted_as`` maps it to an output symbol.
    """

    weights: Weights
    class_starts: np.ndarray
    end: int
    predicted_as: np.ndarray

    @classmethod
    def untrained(
        cls,
        counts: np.ndarray,
        eos_id: int,
        hidden: int,
        extra_output_ids: Sequence[int] = (),
        seed: int = 0,
    ) -> "Network":
        """Initialize a network that predicts the unigram distribution of ``counts``, regardless of context.

        ``extra_output_ids`` gives the output symbol for each additional input symbol.
        """
        predicted_as = np.array([*range(len(counts)), *extra_output_ids], np.uint16)
        cumulative_mass = lengths_to_offsets(np.ceil(np.sqrt(counts)).astype(int))
        class_ids = (
            cumulative_mass[:-1]
            * int(np.sqrt(len(counts) / 2) + 1)
            // cumulative_mass[-1]
        )
        starts = np.array(
            [
                *(class_slice.start for class_slice in slice_by_key(class_ids)),
                len(counts),
            ]
        )
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.1, (len(predicted_as), hidden)),
            "input": rng.normal(0, hidden**-0.5, (3, hidden, hidden)),
            "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (3, hidden, hidden)),
            # Initialize the update gate biases for memory time scales from one step to about fifty.
            "gate_bias": np.stack([np.linspace(-4, 1, hidden), *np.zeros((2, hidden))])[
                :, None
            ],
            "class": np.zeros((len(starts) - 1, hidden)),
            "class_bias": np.log(np.add.reduceat(counts, starts[:-1]) / counts.sum()),
            "symbol": np.zeros((len(counts), hidden)),
            "symbol_bias": np.log(counts / counts.sum()),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()},
            starts,
            eos_id,
            predicted_as,
        )

    def flat(self) -> np.ndarray:
        """Flatten all weights into a single parameter vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_flat(self, params: np.ndarray) -> "Network":
        """Return a copy of the network whose weights are views into the flat vector ``params``."""
        parts = np.split(
            params,
            lengths_to_offsets([values.size for values in self.weights.values()])[1:-1],
        )
        weights = {
            name: part.reshape(old.shape)
            for (name, old), part in zip(self.weights.items(), parts)
        }
        return replace(self, weights=weights)

    def trained(
        self, symbols: np.ndarray, learning_rate: float, bptt_steps: int = 16
    ) -> "Network":
        """Return a copy trained for one epoch of truncated backpropagation through time on EOS-terminated texts.

        The symbols are split into parallel streams. Each window of ``bptt_steps`` symbols passes its hidden state
        to the next and applies one RMSProp update. The learning rate decays linearly towards 0.
        """
        batch_size = int(np.clip(len(symbols) // (250 * bptt_steps), 1, 512))
        shape = (batch_size, -(-len(symbols) // batch_size))
        inputs = np.resize(np.roll(symbols, 1), shape).T
        targets = np.resize(symbols, shape).T
        params = self.flat()
        network = self.with_flat(params)
        mean_square = np.zeros_like(params)
        state = np.zeros((batch_size, self.weights["embedding"].shape[1]), params.dtype)
        for iteration, start in enumerate(range(0, len(inputs), bptt_steps), 1):
            window = slice(start, start + bptt_steps)
            _, grads, state = network.gradients(inputs[window], targets[window], state)
            flat_grad = np.concatenate([grads[name].ravel() for name in self.weights])
            mean_square += max(0.02, 1 / iteration) * (
                flat_grad * flat_grad - mean_square
            )
            flat_grad *= learning_rate * (1 - start / len(inputs))
            flat_grad /= np.sqrt(mean_square) + 0.05
            params -= flat_grad
        return network

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, Weights, np.ndarray]:
        """Return the negative log-likelihood, its gradients and the final hidden state for a (steps, batch) window."""
        (num_steps, batch_size), hidden, dtype = (
            inputs.shape,
            state.shape[1],
            state.dtype,
        )
        w_input, w_recurrent = self._gate_matrices()
        state_mask = (inputs != self.end).astype(dtype)
        embedded = _append_bias_column(self.weights["embedding"]).take(inputs, axis=0)
        state = np.ascontiguousarray(state.T)
        cache = []
        states = np.ones_like(embedded)
        for step in range(num_steps):
            prev_state = state * state_mask[step]
            state, activations = _gru_step(
                w_recurrent, w_input @ embedded[step].T, prev_state
            )
            states[step, :, :hidden] = state.T
            cache.append((prev_state, *activations))
        log_probs, grads, d_output = self._predict(
            states.reshape(-1, hidden + 1), targets.ravel(), True
        )

        d_output = d_output.reshape(num_steps, batch_size, hidden)
        d_state = np.zeros_like(state)
        d_embed = np.empty((num_steps, hidden, batch_size), dtype)
        d_gates = np.empty((3 * hidden, batch_size), dtype)
        d_update, d_reset, d_candidate = d_gates.reshape(3, hidden, batch_size)
        d_w_input = np.zeros_like(w_input)
        d_w_recurrent = np.zeros_like(w_recurrent)
        for step in reversed(range(num_steps)):
            prev_state, update, reset, candidate, state_proj, state_delta = cache.pop()
            d_state += d_output[step].T
            d_tanh_output = d_state * update
            d_state -= d_tanh_output
            np.multiply(d_state, state_delta, out=d_update)
            np.multiply(d_tanh_output, 1 - candidate * candidate, out=d_candidate)
            d_state_proj = d_candidate * reset
            np.multiply(d_state_proj * state_proj, 1 - reset, out=d_reset)
            d_w_input += d_gates @ embedded[step]
            np.matmul(w_input[:, :hidden].T, d_gates, out=d_embed[step])
            d_candidate[:] = d_state_proj
            d_w_recurrent += d_gates @ prev_state.T
            d_state += w_recurrent.T @ d_gates
            d_state *= state_mask[step]
        flat_indices = (
            inputs[:, None, :].astype(np.int64, order="C") * hidden
            + np.arange(hidden)[:, None]
        )
        embedding_grad = np.bincount(
            flat_indices.ravel(), d_embed.ravel(), self.weights["embedding"].size
        )
        grads["embedding"] = embedding_grad.astype(dtype).reshape(-1, hidden)
        grads["input"], grads["gate_bias"] = np.split(
            d_w_input.reshape(3, hidden, -1).mT, [hidden], axis=1
        )
        grads["recurrent"] = d_w_recurrent.reshape(3, hidden, hidden).mT
        return (
            -float(log_probs.sum()),
            {name: grads[name] for name in self.weights},
            state.T,
        )

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-likelihood (natural log) of each text ``symbols[offsets[i]:offsets[i + 1]]``.

        Texts are batched by length. Hidden states are buffered and scored one window at a time, with the state
        carried across windows, so memory usage is independent of text length.
        """
        w_input, w_recurrent = self._gate_matrices()
        input_proj = _append_bias_column(self.weights["embedding"]) @ w_input.T
        hidden = w_recurrent.shape[1]
        length_order = np.argsort(-np.diff(offsets), kind="stable")
        totals = np.zeros(len(offsets) - 1)
        states = np.ones(
            (_SCORING_WINDOW + _SCORING_BATCH_SIZE, hidden + 1), input_proj.dtype
        )
        window = []
        n_rows = 0
        for batch_start in range(0, len(length_order), _SCORING_BATCH_SIZE):
            batch = length_order[batch_start : batch_start + _SCORING_BATCH_SIZE]
            starts = offsets[batch]
            lengths = (offsets[batch + 1] - offsets[batch]).tolist()
            n_active = len(batch)
            state = np.zeros((hidden, n_active), input_proj.dtype)
            prev_symbols = np.full(n_active, self.end)
            for step in range(lengths[0]):
                while lengths[n_active - 1] <= step:
                    n_active -= 1
                state, _ = _gru_step(
                    w_recurrent,
                    input_proj.take(prev_symbols[:n_active], axis=0).T,
                    state[:, :n_active],
                )
                prev_symbols = symbols[step:].take(starts[:n_active])
                states[n_rows : n_rows + n_active, :hidden] = state.T
                window.append((prev_symbols, batch[:n_active]))
                n_rows += n_active
                if n_rows >= _SCORING_WINDOW or step + 1 == lengths[0]:
                    targets, text_indices = map(np.concatenate, zip(*window))
                    totals += np.bincount(
                        text_indices,
                        self._predict(states[:n_rows], targets, False)[0],
                        len(totals),
                    )
                    window, n_rows = [], 0
        return totals

    def _gate_matrices(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the input weights (with a bias column) and recurrent weights, stacked row-wise for the three gates."""
        w_input = np.concatenate(
            [self.weights["input"], self.weights["gate_bias"]], axis=1
        )
        return np.concatenate(w_input.mT), np.concatenate(self.weights["recurrent"].mT)

    def _predict(self, states: np.ndarray, targets: np.ndarray, compute_grads: bool):
        """Return the log probability of each target, given hidden states with a trailing bias column of ones.

        If ``compute_grads`` is true, also return the gradients with respect to the output weights and the states.
        """
        targets = self.predicted_as.take(targets)
        order = np.argsort(targets, kind="stable")
        states, targets = states.take(order, axis=0), targets.take(order).astype(
            np.intp
        )
        starts = self.class_starts.tolist()
        row_starts = np.searchsorted(targets, self.class_starts).tolist()
        class_ids = np.repeat(np.arange(len(starts) - 1), np.diff(row_starts))
        labels = {
            "class": class_ids,
            "symbol": targets - self.class_starts.take(class_ids),
        }
        softmax_blocks = [("class", 0, len(starts) - 1, 0, len(targets))]
        softmax_blocks += [
            ("symbol", *starts[i : i + 2], *row_starts[i : i + 2])
            for i in range(len(starts) - 1)
        ]

        w_output = {
            layer: np.column_stack([self.weights[layer], self.weights[f"{layer}_bias"]])
            for layer in labels
        }
        w_base2 = {layer: matrix / math.log(2) for layer, matrix in w_output.items()}
        # Hidden states lie in [-1, 1], so the L1 norm of each weight row bounds its logit.
        use_fast_exp = states.dtype == np.float32 and all(
            np.abs(m).sum(axis=1).max() < 60 for m in w_base2.values()
        )
        target_probs = {
            layer: np.ones(len(targets), states.dtype if use_fast_exp else float)
            for layer in labels
        }
        d_weights = {layer: np.zeros_like(matrix) for layer, matrix in w_output.items()}
        d_states = np.zeros(
            (len(states) if compute_grads else 0, states.shape[1] - 1), states.dtype
        )
        for layer, low, high, row_start, row_end in softmax_blocks:
            batch_size = max(_LOGITS_PER_BATCH // (high - low), 1)
            for start in range(row_start, row_end, batch_size):
                rows = slice(start, min(start + batch_size, row_end))
                scores = w_base2[layer][low:high] @ states[rows].T
                scores = (
                    _scaled_exp2_inplace(scores)
                    if use_fast_exp
                    else np.exp2(scores - scores.max(axis=0), dtype=float)
                )
                flat_idx = labels[layer][rows] * scores.shape[1] + np.arange(
                    scores.shape[1]
                )
                total = scores.sum(axis=0)
                target_probs[layer][rows] = scores.take(flat_idx) / total
                if compute_grads:
                    scores *= 1 / total
                    scores.put(flat_idx, target_probs[layer][rows] - 1)
                    d_weights[layer][low:high] += scores @ states[rows]
                    d_states[rows] += scores.T @ self.weights[layer][low:high]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        log_probs = (
            np.log(target_probs["class"]) + np.log(target_probs["symbol"])
        ).take(inverse_order)
        if not compute_grads:
            return log_probs, None, None
        grads = {layer: matrix[:, :-1] for layer, matrix in d_weights.items()}
        grads |= {f"{layer}_bias": matrix[:, -1] for layer, matrix in d_weights.items()}
        return log_probs, grads, d_states.take(inverse_order, axis=0)


def _gru_step(
    w_recurrent: np.ndarray, input_proj: np.ndarray, prev_state: np.ndarray
) -> tuple[np.ndarray, tuple]:
    """Return the next state and the activations for backprop. The sigmoid is computed as ``(1 + tanh(x / 2)) / 2``."""
    hidden = len(prev_state)
    recurrent_proj = w_recurrent @ prev_state
    gates = recurrent_proj[: 2 * hidden]
    state_proj = recurrent_proj[2 * hidden :]
    gates += input_proj[: 2 * hidden]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    update, reset = gates[:hidden], gates[hidden:]
    candidate = reset * state_proj
    candidate += input_proj[2 * hidden :]
    np.tanh(candidate, out=candidate)
    state_delta = candidate - prev_state
    state_delta *= update
    return prev_state + state_delta, (update, reset, candidate, state_proj, state_delta)


def _scaled_exp2_inplace(exponents: np.ndarray) -> np.ndarray:
    """Approximate ``2 ** exponents`` in place, up to a constant factor, for float32 values between -60 and 60.

    NumPy's ``exp`` is not vectorized on many CPUs, whereas these operations are vectorized on all of them.
    """
    biased = exponents + _ROUNDING_BIAS
    divisor = biased - _ROUNDING_BIAS
    exponents -= divisor
    np.subtract(exponents, _POWER_A, out=divisor)
    divisor *= exponents
    divisor += _POWER_B
    exponents /= divisor
    exponents += _POWER_C
    result_bits = exponents.view(np.int32)
    exponent_bits = biased.view(np.int32)
    exponent_bits <<= 23
    result_bits += exponent_bits
    return exponents


def _append_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix), matrix.dtype)])
