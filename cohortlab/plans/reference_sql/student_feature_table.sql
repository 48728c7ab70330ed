SELECT * FROM student_features
