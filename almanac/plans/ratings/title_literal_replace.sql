SELECT isbn, book_title, replace(book_title, 'a', 'L') AS title_replaced
FROM books
