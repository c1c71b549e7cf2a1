"""The classifier stored in checkpoints: strided convolutions, pooling and a linear layer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

STRIDE = 2

# A model maps inputs shaped (photo, channel, row, column) to logits shaped (photo, class).
Model = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Layer:
    """A convolution with swish activation if ``weight`` is 4-D, otherwise a linear layer.

    Matrix products are computed per sample, so a result never depends on the rest of the batch.
    """

    name: str
    weight: np.ndarray
    bias: np.ndarray

    @property
    def matrix(self) -> np.ndarray:
        """The parameter matrix: one row per output, holding its weights followed by its bias."""
        return np.column_stack([self.weight.reshape(len(self.bias), -1), self.bias])

    def with_matrix(self, values: np.ndarray) -> Layer:
        """Return a copy of this layer with new parameters, laid out as in :attr:`matrix`."""
        matrix = values.reshape(len(self.bias), -1)
        return Layer(
            self.name, matrix[:, :-1].reshape(self.weight.shape), matrix[:, -1]
        )

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
        """Return the output and a backward function that computes parameter and input gradients."""
        return (
            self._convolve(inputs) if self.weight.ndim == 4 else self._project(inputs)
        )

    def _project(self, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
        features = global_average_pool(inputs)

        def backward(grad_output: np.ndarray, needs_input_grad: bool):
            grad_params = np.column_stack(
                [grad_output.T @ features, grad_output.sum(axis=0)]
            )
            if not needs_input_grad:
                return grad_params, None
            grad_per_pixel = (grad_output @ self.weight)[:, :, None, None] / inputs[
                0, 0
            ].size
            return grad_params, np.broadcast_to(grad_per_pixel, inputs.shape)

        return (features[:, None] @ self.weight.T)[:, 0] + self.bias, backward

    def _convolve(self, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
        kernel = self.weight.reshape(len(self.bias), -1)
        windows = self._windows(inputs)
        batch_size, out_height, out_width = windows.shape[:3]
        patches = windows.reshape(batch_size, out_height * out_width, -1)
        z = patches @ kernel.T + self.bias
        sigmoid = (1 + np.tanh(z / 2)) / 2

        def backward(grad_output: np.ndarray, needs_input_grad: bool):
            dz = (
                grad_output.reshape(batch_size, len(kernel), -1).swapaxes(1, 2)
                * sigmoid
                * (1 + z * (1 - sigmoid))
            )
            grad_weight = np.tensordot(dz, patches, ((0, 1), (0, 1)))
            grad_params = np.column_stack([grad_weight, dz.sum(axis=(0, 1))])
            if not needs_input_grad:
                return grad_params, None
            grad_input = np.zeros(inputs.shape)
            grad_windows = (dz @ kernel).reshape(windows.shape)
            grad_input_view = self._windows(grad_input, writeable=True)
            for i, j in np.ndindex(self.weight.shape[2:]):
                grad_input_view[..., i, j] += grad_windows[..., i, j]
            return grad_params, grad_input

        return (z * sigmoid).swapaxes(1, 2).reshape(
            batch_size, -1, out_height, out_width
        ), backward

    def _windows(self, feature_maps: np.ndarray, writeable: bool = False) -> np.ndarray:
        """Return a window view shaped (sample, row, column, channel, kernel row, kernel column)."""
        view = np.lib.stride_tricks.sliding_window_view(
            feature_maps, self.weight.shape[2:], axis=(2, 3), writeable=writeable
        )
        return view[:, :, ::STRIDE, ::STRIDE].transpose(0, 2, 3, 1, 4, 5)


@dataclass(frozen=True)
class Network:
    """Layers applied in order to inputs shaped (sample, channel, row, column)."""

    layers: tuple[Layer, ...]

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        for layer in self.layers:
            inputs, _ = layer.forward(inputs)
        return inputs

    def __getitem__(self, layer_slice: slice) -> Network:
        return Network(self.layers[layer_slice])

    def __add__(self, other: Network) -> Network:
        return Network(self.layers + other.layers)

    @property
    def parameters(self) -> np.ndarray:
        """The parameter matrices of all layers, flattened into one vector."""
        return np.concatenate([layer.matrix.ravel() for layer in self.layers])

    def with_parameters(self, parameters: np.ndarray) -> Network:
        """Return a copy of this network with new parameters, laid out as in :attr:`parameters`."""
        ends = np.cumsum([layer.weight.size + layer.bias.size for layer in self.layers])
        return Network(
            tuple(map(Layer.with_matrix, self.layers, np.split(parameters, ends[:-1])))
        )

    def endpoints(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """Return the feature map at each resolution, highest resolution first."""
        feature_maps = {}
        for level, layer in enumerate(self.layers[:-1], start=1):
            inputs, _ = layer.forward(inputs)
            feature_maps[f"reduction_{level}"] = inputs
        return feature_maps

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, Callable]:
        """Return logits and a function that backpropagates their gradient to :attr:`parameters`."""
        tape = []
        for layer in self.layers:
            inputs, layer_backward = layer.forward(inputs)
            tape.append(layer_backward)

        def backward(grad_output: np.ndarray) -> np.ndarray:
            layer_grads = []
            for depth in reversed(range(len(tape))):
                grad_params, grad_output = tape[depth](
                    grad_output, needs_input_grad=depth > 0
                )
                layer_grads.append(grad_params.ravel())
            return np.concatenate(layer_grads[::-1])

        return inputs, backward


def linear_head(weight: np.ndarray, bias: np.ndarray) -> Network:
    """Build a network containing only the final linear layer."""
    return Network((Layer("fc", weight, bias),))


def zero_head(n_classes: int, n_features: int) -> Network:
    """Build a zero-initialised linear head."""
    return linear_head(np.zeros((n_classes, n_features)), np.zeros(n_classes))


def global_average_pool(feature_maps: np.ndarray) -> np.ndarray:
    """Average each channel over its spatial axes. Feature vectors are returned unchanged."""
    return feature_maps.mean(axis=(2, 3)) if feature_maps.ndim == 4 else feature_maps
