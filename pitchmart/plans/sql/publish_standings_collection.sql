-- uses: standings
SELECT (row_num_pos::BIGINT - 1) // 25 + 1 AS page, (row_num_pos - 1) % 25 + 1 AS item_no,
       * EXCLUDE (dense_rank_pos, row_num_pos)
FROM standings
