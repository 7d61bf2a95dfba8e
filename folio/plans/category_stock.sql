CREATE TABLE IDENTIFIER(:target) USING parquet AS
SELECT category, count(*) AS books, sum(stock) AS copies, max(reviews) AS most_reviews
FROM IDENTIFIER(:books)
GROUP BY category;
