"""Build PNG, JPEG and ONNX files for tests. JPEG encoding uses the JVM's ImageIO."""

import struct
import zlib

PNG_COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def encode_png(image, filters=(0,), palette=None, depth=8):
    """Encode a PNG, cycling through ``filters`` by row. At depth 16, a sample spans two values."""
    height, width, stride = image.shape
    rows = [[0] * (width * stride), *image.reshape(height, -1).tolist()]
    scanlines = bytearray()
    for y in range(height):
        above = rows[y]
        row = rows[y + 1]
        filter_type = filters[y % len(filters)]
        scanlines.append(filter_type)
        for x, value in enumerate(row):
            left, upper_left = (
                (row[x - stride], above[x - stride]) if x >= stride else (0, 0)
            )
            estimate = left + above[x] - upper_left
            paeth = min(
                (left, above[x], upper_left), key=lambda sample: abs(estimate - sample)
            )
            scanlines.append(
                (
                    value
                    - (0, left, above[x], (left + above[x]) // 2, paeth)[filter_type]
                )
                % 256
            )
    colour_type = PNG_COLOUR_TYPES[stride * 8 // depth] if palette is None else 3
    compressed = zlib.compress(scanlines)
    chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour_type, 0, 0, 0))
    ]
    chunks += [] if palette is None else [(b"PLTE", palette.tobytes())]
    chunks += [(b"IDAT", compressed[:5]), (b"IDAT", compressed[5:]), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(payload))
        + tag
        + payload
        + struct.pack(">I", zlib.crc32(tag + payload))
        for tag, payload in chunks
    )


def jpeg(spark, image):
    """Encode a JPEG with chroma subsampling, as a camera would."""
    return encode_image(spark, image, "jpeg")


def encode_cmyk_jpeg(spark, image):
    """Encode a four-channel JPEG without colour conversion."""
    return encode_image(spark, image, "jpeg", raw=True)


def insert_jpeg_segment(content, marker, payload):
    """Insert a segment into a JPEG header, before the first quantisation table."""
    offset = content.index(b"\xff\xdb")
    return (
        content[:offset]
        + bytes([0xFF, marker])
        + (len(payload) + 2).to_bytes(2)
        + payload
        + content[offset:]
    )


def encode_image(spark, image, image_format, progressive=False, raw=False):
    """Encode an image in the given format. For PNG, ``progressive`` enables interlacing."""
    jvm = spark.sparkContext._jvm
    image_io = jvm.javax.imageio.ImageIO
    sink = jvm.java.io.ByteArrayOutputStream()
    java_image = image_io.read(jvm.java.io.ByteArrayInputStream(encode_png(image)))
    java_image = java_image.getRaster() if raw else java_image
    iterator_utils = jvm.org.apache.commons.collections4.IteratorUtils
    writer = iterator_utils.first(image_io.getImageWritersByFormatName(image_format))
    stream = image_io.createImageOutputStream(sink)

    def invoke_writer(name, *args):
        """Invoke a method via the public base class, as concrete writers block reflection."""
        base_class = jvm.java.lang.Class.forName("javax.imageio.ImageWriter")
        overloads = (m for m in base_class.getMethods() if m.getName() == name)
        method = next(m for m in overloads if m.getParameterCount() == len(args))
        java_args = spark.sparkContext._gateway.new_array(jvm.Object, len(args))
        for i, value in enumerate(args):
            java_args[i] = value
        return method.invoke(writer, java_args)

    options = jvm.javax.imageio.plugins.jpeg.JPEGImageWriteParam(None)
    options.setProgressiveMode(int(progressive))
    invoke_writer("setOutput", stream)
    invoke_writer(
        "write", None, jvm.javax.imageio.IIOImage(java_image, None, None), options
    )
    stream.close()
    return bytes(sink.toByteArray())


def build_onnx_classifier(weight):
    """Build an ONNX model with outputs ``logits`` (channel means @ ``weight``) and ``pooled``."""

    def encode_node(op_type, inputs, output):
        input_fields = (_encode_field(1, name) for name in inputs)
        return _encode_field(
            1, *input_fields, _encode_field(2, output), _encode_field(4, op_type)
        )

    def encode_value_info(field_number, name):
        return _encode_field(
            field_number,
            _encode_field(1, name),
            _encode_field(2, _encode_field(1, _encode_field(1, 1))),
        )

    shape = (_encode_field(1, dim) for dim in weight.shape)
    raw_data = weight.astype("<f4").tobytes()
    graph = [
        encode_node(b"GlobalAveragePool", [b"inputs"], b"pooled"),
        encode_node(b"Flatten", [b"pooled"], b"flat"),
        encode_node(b"MatMul", [b"flat", b"weight"], b"logits"),
        _encode_field(2, b"classifier"),
        _encode_field(
            5,
            *shape,
            _encode_field(2, 1),
            _encode_field(8, b"weight"),
            _encode_field(9, raw_data)
        ),
        encode_value_info(11, b"inputs"),
        encode_value_info(12, b"logits"),
        encode_value_info(12, b"pooled"),
    ]
    return (
        _encode_field(1, 8)
        + _encode_field(7, *graph)
        + _encode_field(8, _encode_field(2, 13))
    )


def _encode_field(field_number, *parts):
    """Encode a protobuf field: a varint for an integer, otherwise the concatenated byte strings."""
    if isinstance(parts[0], int):
        return _encode_varint(field_number << 3) + _encode_varint(parts[0])
    payload = b"".join(parts)
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )
