"""32-bit hashing of client card numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import shiftleft, shiftright


def client_hash(client: Column) -> Column:
    """Return the XOR of a client ID's high and low 32 bits as a signed integer.

    Systems limited to 32-bit IDs identify clients by this hash. Different card numbers can
    collide, so this library never uses it as a key.
    """
    xor_bits = client.bitwiseXOR(shiftleft(client, 32))
    return shiftright(xor_bits, 32).cast("int")
