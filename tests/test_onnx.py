"""Tests for ONNX model inference, using two small synthetic networks encoded directly as protobuf."""

import pytest

from tablewright.models.onnx_file import onnx_tensor_classifier, onnx_text_classifier
from tablewright.operators.inference import predict
from tests.support import assert_rows_equal, table

pytest.importorskip("onnxruntime")

FLOAT, INT64 = 1, 7


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def tensor(name: str, element_type: int, *dims: int | str) -> bytes:
    shape = encode_message(
        *((1, encode_message((1 if isinstance(dim, int) else 2, dim))) for dim in dims)
    )
    return encode_message(
        (1, name),
        (2, encode_message((1, encode_message((1, element_type), (2, shape))))),
    )


def node(op_type: str, inputs: list[str], output: str, *attributes: bytes) -> bytes:
    return encode_message(
        *((1, name) for name in inputs),
        (2, output),
        (4, op_type),
        *((5, attr) for attr in attributes),
    )


def network(nodes: list[bytes], inputs: list[bytes], output: bytes) -> bytes:
    graph = encode_message(
        *((1, node_proto) for node_proto in nodes),
        (2, "test"),
        *((11, value_info) for value_info in inputs),
        (12, output),
    )
    return encode_message((1, 7), (8, encode_message((2, 11))), (7, graph))


def test_text_classifier_receives_padded_ids_and_attention_mask(spark, tmp_path):
    reduce_axes = encode_message((1, "axes"), (8, 1), (20, 7))
    concat_axis = encode_message((1, "axis"), (3, 1), (20, 2))
    nodes = [
        node("Mul", ["input_ids", "attention_mask"], "seen"),
        node("ReduceSum", ["seen"], "total", reduce_axes),
        node("ReduceSum", ["attention_mask"], "length", reduce_axes),
        node("Concat", ["total", "length"], "logits", concat_axis),
    ]
    inputs = [
        tensor(name, INT64, "batch", "width")
        for name in ("input_ids", "attention_mask")
    ]
    (tmp_path / "text.onnx").write_bytes(
        network(nodes, inputs, tensor("logits", INT64, "batch", 2))
    )
    model = onnx_text_classifier(
        spark, str(tmp_path / "text.onnx"), ["total", "length"], pad_id=99
    )
    df = table(
        spark, "id long, ids array<long>", enumerate([[5], [0, 1, 0], None])
    ).coalesce(1)
    scored = predict(df, model, "ids").select("id", "logits", "predicted_name")
    assert_rows_equal(
        scored, [(0, [5, 1], "total"), (1, [1, 3], "length"), (2, None, None)]
    )


def test_tensor_classifier_reshapes_rows_to_declared_input_shape(spark, tmp_path):
    inputs = [tensor("image", FLOAT, "batch", 1, 2, 2)]
    output = tensor("logits", FLOAT, "batch", 4)
    (tmp_path / "image.onnx").write_bytes(
        network([node("Flatten", ["image"], "logits")], inputs, output)
    )
    model = onnx_tensor_classifier(spark, str(tmp_path / "image.onnx"), "abcd")
    df = table(spark, "tensor array<float>", [[[0.0, 0.5, 2.0, 1.0]]])
    assert_rows_equal(predict(df, model, "tensor").select("predicted_name"), [["c"]])


def test_missing_model_file_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        onnx_text_classifier(spark, f"{folder}/absent.onnx", ["no", "yes"])
