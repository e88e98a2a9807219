coalesce(
  regexp_full_match(digits, '[0-9]{14}')
  AND digits <> repeat(digits[1], 14)
  AND list_bool_and(list_transform([12, 13], lambda n:
    ascii(digits[n + 1]) - 48 = [0, 0, 9, 8, 7, 6, 5, 4, 3, 2, 1][1 + CAST(list_sum(
      list_transform(range(1, n + 1), lambda i: (ascii(digits[i]) - 48) * (2 + (n - i) % 8))
    ) % 11 AS INTEGER)])),
  false)
