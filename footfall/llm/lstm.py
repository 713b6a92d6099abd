"""A bidirectional LSTM in NumPy that outputs one logit per sequence element.

Sequences are concatenated without padding. Each time step advances all active sequences in both
directions at once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from footfall.llm.arrays import lengths_to_offsets
from footfall.llm.learning import sigmoid

Weights = dict[str, np.ndarray]


class StepCache(NamedTuple):
    """Values cached at one time step for backpropagation. The first axis of every array is the direction."""

    rows: np.ndarray
    read: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    cell_before: np.ndarray
    squashed_cell: np.ndarray
    state: np.ndarray


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    weights = {
        "gates": rng.normal(
            0,
            (input_size + hidden_size) ** -0.5,
            (2, input_size + hidden_size, 4 * hidden_size),
        ),
        "gate_bias": np.zeros((2, 1, 4 * hidden_size)),
        "output": rng.normal(0, hidden_size**-0.5, (2, hidden_size, 1)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward_steps(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> Iterator[StepCache]:
    hidden_size = weights["output"].shape[1]
    offsets = lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    endpoints = np.stack([offsets[:-1], offsets[1:] - 1])[:, longest_first]
    state = cell = np.zeros((2, len(lengths), hidden_size), inputs.dtype)
    for step in range(lengths.max(initial=0)):
        n_active = np.count_nonzero(lengths > step)
        rows = endpoints[:, :n_active] + [[step], [-step]]
        gate_inputs = np.concatenate([inputs[rows], state[:, :n_active]], axis=2)
        preact = gate_inputs @ weights["gates"] + weights["gate_bias"]
        gates = sigmoid(preact[..., hidden_size:])
        candidate = np.tanh(preact[..., :hidden_size])
        input_gate, forget_gate, output_gate = np.split(gates, 3, axis=2)
        prev_cell = cell[:, :n_active]
        cell = forget_gate * prev_cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        state = output_gate * tanh_cell
        yield StepCache(
            rows, gate_inputs, gates, candidate, prev_cell, tanh_cell, state
        )


def compute_logits(
    weights: Weights, steps: Iterator[StepCache] | list[StepCache], n_elements: int
) -> np.ndarray:
    direction_logits = np.zeros((2, n_elements), weights["output"].dtype)
    for step in steps:
        np.put_along_axis(
            direction_logits,
            step.rows,
            (step.state @ weights["output"])[..., 0],
            axis=1,
        )
    return direction_logits.sum(axis=0)


def compute_gradients(
    weights: Weights, steps: list[StepCache], d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Backpropagate ``d_logits`` and return the loss gradients with respect to the weights and inputs."""
    hidden_size = weights["output"].shape[1]
    d_weights = {
        name: np.zeros_like(weights[name]) for name in ("gates", "gate_bias", "output")
    }
    d_inputs = np.zeros(
        (2, len(d_logits), weights["gates"].shape[1] - hidden_size), d_logits.dtype
    )
    d_state_next = np.zeros_like(steps[0].state)
    d_cell_next = np.zeros_like(steps[0].state)
    for step in reversed(steps):
        n_active = step.rows.shape[1]
        d_step_logits = d_logits[step.rows][..., None]
        input_gate, forget_gate, output_gate = np.split(step.gates, 3, axis=2)
        d_state = d_state_next[:, :n_active] + d_step_logits * weights["output"].mT
        d_cell = d_cell_next[:, :n_active] + d_state * output_gate * (
            1 - step.squashed_cell**2
        )
        d_gates = np.dstack(
            [
                d_cell * step.candidate,
                d_cell * step.cell_before,
                d_state * step.squashed_cell,
            ]
        )
        d_preact = np.dstack(
            [
                d_cell * input_gate * (1 - step.candidate**2),
                d_gates * step.gates * (1 - step.gates),
            ]
        )
        d_gate_inputs = d_preact @ weights["gates"].mT
        d_weights["output"] += step.state.mT @ d_step_logits
        d_weights["gates"] += step.read.mT @ d_preact
        d_weights["gate_bias"] += d_preact.sum(axis=1, keepdims=True)
        d_inputs[[[0], [1]], step.rows] = d_gate_inputs[..., :-hidden_size]
        d_state_next[:, :n_active], d_cell_next[:, :n_active] = (
            d_gate_inputs[..., -hidden_size:],
            d_cell * forget_gate,
        )
    return d_weights, d_inputs.sum(axis=0)
