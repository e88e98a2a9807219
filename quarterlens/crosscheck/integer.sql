'[+-]?[0-9]{1,9}'
