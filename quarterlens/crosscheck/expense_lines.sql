SELECT * FROM ($parsed_lines) WHERE reg_ans <> '' AND cd_conta_contabil[1:2] IN ('41', '42')
