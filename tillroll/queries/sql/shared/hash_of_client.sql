-- The XOR of the high and low 32 bits of "client", as a signed integer.
(xor(xor(client, client >> 32) & 4294967295, 2147483648) - 2147483648)::INTEGER
